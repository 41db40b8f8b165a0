"""DuckDB SQL equivalents of the queries in ``similarity``."""

from tastemill.queries import common_sql as sql

_UPPER_TRIANGLE = "SELECT * FROM pairs WHERE id_a < id_b"
_ALL_PAIRS = """every AS (
    SELECT a.i AS id_a, b.i AS id_b
    FROM (SELECT DISTINCT i FROM r) a JOIN (SELECT DISTINCT i FROM r) b ON a.i < b.i)"""

PAIR_STATISTICS = sql.statement(
    sql.FROM_LOG,
    sql.PAIR_SUMS,
    f"""SELECT id_a, id_b, n_common, {sql.rounded("dot", 9)} AS dot,
        {sql.rounded("norm_sq_a", 9)} AS norm_sq_a, {sql.rounded("norm_sq_b", 9)} AS norm_sq_b
    FROM sums WHERE id_a < id_b""",
)

ADJUSTED_COSINE = sql.statement(sql.FROM_LOG, sql.cosine(), _UPPER_TRIANGLE)

DENSE_COSINE = sql.statement(
    sql.FROM_LOG,
    sql.cosine(scale=2),
    _ALL_PAIRS,
    """SELECT id_a, id_b, coalesce(n_common, 0) AS n_common, similarity
    FROM every LEFT JOIN pairs USING (id_a, id_b)""",
)

CITY_BLOCK = sql.statement(
    sql.FROM_LOG,
    sql.CO_COUNTS,
    """SELECT a.i AS id_a, b.i AS id_b, coalesce(c.n_common, 0) AS n_common,
        1 / (1 + a.n + b.n - 2 * coalesce(c.n_common, 0)) AS similarity
    FROM raters a JOIN raters b ON a.i < b.i LEFT JOIN common c ON c.id_a = a.i AND c.id_b = b.i""",
)

ITEM_PEARSON = sql.statement(sql.FROM_LOG, sql.pearson("i", "u", 9), _UPPER_TRIANGLE)

USER_PEARSON = sql.statement(
    sql.FROM_PREFERENCES, sql.pearson("u", "i", 9), _UPPER_TRIANGLE
)

SIMILARITY_GRAPH = sql.statement(
    sql.FROM_LOG,
    sql.cosine(),
    """SELECT id_a AS movie_id, id_b AS neighbor_id, n_common, similarity
    FROM pairs WHERE similarity > 0.3""",
)

MOVIE_NEIGHBORS = sql.statement(
    sql.FROM_LOG,
    sql.ITEM_NEIGHBORS,
    "SELECT id_a AS movie_id, rank, id_b AS neighbor_id, similarity FROM neighbors",
)

NEAREST_USERS = sql.statement(
    sql.FROM_PREFERENCES,
    sql.pearson("u", "i"),
    sql.top_k_neighbors(3),
    "SELECT id_a AS user_id, rank, id_b AS neighbor_id, n_common, similarity FROM neighbors",
)

SIMILAR_TITLES = sql.statement(
    sql.FROM_LOG,
    sql.TITLES,
    sql.cosine(),
    sql.top_k_neighbors(
        10, "similarity > 0.3 AND n_common >= 5 AND id_b IN (SELECT i FROM catalog)"
    ),
    """SELECT id_a AS movie_id, rank, id_b AS neighbor_id, title AS neighbor_title, n_common,
        similarity
    FROM neighbors JOIN catalog ON i = id_b WHERE id_a IN (SELECT i FROM catalog)""",
)

ORDERED_SIMILARITY = sql.statement(
    sql.FROM_PREFERENCES,
    sql.cosine(),
    """SELECT id_a, id_b, similarity,
        row_number() OVER (ORDER BY similarity NULLS LAST, id_a, id_b) AS position
    FROM pairs WHERE id_a < id_b""",
)

REFRESHED_SIMILARITY = sql.statement(
    sql.UPDATED_STORE,
    "r AS (SELECT user_id AS u, item_id AS i, rating FROM updated WHERE isfinite(rating))",
    sql.cosine(),
    _UPPER_TRIANGLE,
)

TASTE_GROUPS = sql.statement(
    sql.FROM_PREFERENCES,
    sql.pearson("u", "i"),
    sql.top_k_neighbors(3, "similarity > 0"),
    "links AS (SELECT id_a, id_b FROM neighbors UNION SELECT id_b, id_a FROM neighbors)",
    """reached AS (
        SELECT DISTINCT u AS member, u AS origin FROM r
        UNION
        SELECT id_b, origin FROM reached JOIN links ON id_a = member WHERE origin < id_b)""",
    """SELECT member AS user_id, min(origin) AS group_id,
        count(*) OVER (PARTITION BY min(origin)) AS group_size
    FROM reached GROUP BY member""",
)

OVERLAPPING_USERS = sql.statement(
    sql.FROM_PREFERENCES,
    "sized AS (SELECT *, count(*) OVER (PARTITION BY u) AS n FROM r)",
    """SELECT a.u AS id_a, b.u AS id_b, count(*) AS n_common,
        count(*) / (a.n + b.n - count(*)) AS overlap
    FROM sized a JOIN sized b ON a.i = b.i AND a.u < b.u
    GROUP BY a.u, b.u, a.n, b.n HAVING overlap >= 0.5""",
)
