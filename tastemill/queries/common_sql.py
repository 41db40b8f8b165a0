"""Shared DuckDB SQL fragments for the ``*_sql`` modules, written for clarity rather than scale.

Most constants define one or more common table expressions (CTEs). The input ratings are exposed
as ``r(u, i, rating)``.
"""

from __future__ import annotations


def statement(*parts: str) -> str:
    """Build a SQL statement from CTEs and a final SELECT."""
    *ctes, select = parts
    return "WITH RECURSIVE " + ",\n".join(ctes) + "\n" + select


def rounded(value: str, decimals: int = 6) -> str:
    """Round half away from zero, allowing for floating-point error just below the midpoint."""
    return f"(round(({value}) * (1 + 4e-15), {decimals}) + 0.0)"


def trimmed(field: str) -> str:
    """Trim leading and trailing spaces and tabs from a field."""
    return f"trim({field}, ' ' || chr(9))"


def parse_integer(field: str) -> str:
    """Parse a field as a 64-bit integer, or null if it is invalid."""
    text = trimmed(field)
    return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN try_cast({text} AS BIGINT) END"


def parse_finite_number(field: str) -> str:
    """Parse a field as a finite double, or null if it is invalid."""
    text = trimmed(field)
    number_pattern = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
    return f"""CASE WHEN regexp_full_match({text}, '{number_pattern}')
        AND isfinite(try_cast({text} AS DOUBLE)) THEN try_cast({text} AS DOUBLE) END"""


def draw(key: str) -> str:
    """Hash a string key to a deterministic pseudo-random value in [0, 1)."""
    return f"('0x' || substr(md5({key}), 1, 8))::BIGINT / 4294967296.0"


WEIGHT = "round(similarity * 1e6)"
WEIGHTED_MEAN = f"sum({WEIGHT} * rating) / sum({WEIGHT})"
CLAMPED_MEAN = f"""least(
    greatest({WEIGHTED_MEAN}, (SELECT min(rating) FROM r)), (SELECT max(rating) FROM r))"""
HAS_SIGNED_MEAN = f"count(*) >= 2 AND sum({WEIGHT}) <> 0"

LOG = """log AS (
    SELECT * FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating))"""

FROM_LOG = f"""{LOG},
r AS (SELECT user_id AS u, movie_id AS i, avg(rating) AS rating FROM log GROUP BY ALL)"""

FROM_PREFERENCES = """r AS (
    SELECT user_id AS u, item_id AS i, rating FROM preferences WHERE isfinite(rating))"""

RATING_LINES = f"""parsed AS (
    SELECT line_no, file_name, len(f) AS n_fields, {parse_integer("f[1]")} AS user_id,
        {parse_integer("f[2]")} AS movie_id, {parse_finite_number("f[3]")} AS rating, {parse_integer("f[4]")} AS seconds
    FROM (SELECT *, string_split(line, ',') AS f FROM rating_lines)),
checked AS (
    SELECT *, user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL AS good
    FROM parsed)"""

MOVIE_LINES = f"""listed AS (
    SELECT line_no, {parse_integer("split_part(line, ',', 1)")} AS movie_id,
        substr(line, instr(line, ',') + 1) AS rest
    FROM movie_lines WHERE contains(line, ',') AND movie_id IS NOT NULL)"""

FROM_FILES = f"""{RATING_LINES}, {MOVIE_LINES},
r AS (
    SELECT user_id AS u, movie_id AS i, avg(rating) AS rating FROM checked WHERE good GROUP BY ALL),
catalog AS (SELECT DISTINCT movie_id AS i FROM listed)"""

TITLES = (
    "catalog AS (SELECT movie_id AS i, min(title) AS title FROM movies GROUP BY ALL)"
)

CHANGES = f"""changes AS (
    SELECT line_no, {parse_integer("f[1]")} AS user_id, {parse_integer("f[2]")} AS item_id,
        {parse_finite_number("f[3]")} AS rating
    FROM (SELECT *, string_split(replace(line, chr(9), ','), ',') AS f FROM preference_lines)
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL
        AND (rating IS NOT NULL OR {trimmed("f[3]")} = '')),
winners AS (
    SELECT * FROM changes QUALIFY line_no = max(line_no) OVER (PARTITION BY user_id, item_id))"""

FROM_PREFERENCE_FILE = f"""{CHANGES},
r AS (SELECT user_id AS u, item_id AS i, rating FROM winners WHERE rating IS NOT NULL)"""

UPDATED_STORE = f"""{CHANGES},
updated AS (
    SELECT user_id, item_id, coalesce(w.rating, p.rating) AS rating, p.rating AS stored, line_no
    FROM preferences p FULL JOIN winners w USING (user_id, item_id)
    WHERE line_no IS NULL OR w.rating IS NOT NULL)"""

CENTERED = """centered AS (
    SELECT *, avg(rating) OVER (PARTITION BY u) AS mean, rating - mean AS d FROM r)"""

PAIR_SUMS = f"""{CENTERED},
sums AS (
    SELECT a.i AS id_a, b.i AS id_b, count(*) AS n_common, sum(a.d * b.d) AS dot,
        sum(a.d * a.d) AS norm_sq_a, sum(b.d * b.d) AS norm_sq_b
    FROM centered a JOIN centered b ON a.u = b.u AND a.i <> b.i GROUP BY ALL)"""

CO_COUNTS = """raters AS (SELECT i, count(*) AS n FROM r GROUP BY ALL),
common AS (
    SELECT a.i AS id_a, b.i AS id_b, count(*) AS n_common
    FROM r a JOIN r b ON a.u = b.u AND a.i <> b.i GROUP BY ALL)"""


def cosine(scale: int = 1) -> str:
    """Build ``pairs``: scaled adjusted cosine similarity of co-rated items, in both directions."""
    similarity_expr = rounded(f"{scale} * dot / (sqrt(norm_sq_a) * sqrt(norm_sq_b))")
    return f"""{PAIR_SUMS},
    pairs AS (
        SELECT id_a, id_b, n_common,
            CASE WHEN sqrt(least(norm_sq_a, norm_sq_b)) >= 1e-9 THEN {similarity_expr} END AS similarity
        FROM sums)"""


def pearson(id_col: str, join_key: str, decimals: int = 6) -> str:
    """Build ``pairs``: Pearson correlation of users (``u``) or items (``i``), in both directions."""
    return f"""pairs AS (
        SELECT a.{id_col} AS id_a, b.{id_col} AS id_b, count(*) AS n_common,
            CASE WHEN least(var_pop(a.rating), var_pop(b.rating)) >= 1e-12
                THEN {rounded("corr(a.rating, b.rating)", decimals)} END AS similarity
        FROM r a JOIN r b ON a.{join_key} = b.{join_key} AND a.{id_col} <> b.{id_col}
        GROUP BY ALL)"""


def top_k_neighbors(k: int, condition: str = "similarity IS NOT NULL") -> str:
    """Build ``neighbors``: the ``k`` most similar ``pairs`` per ``id_a`` matching ``condition``."""
    return f"""neighbors AS (
        SELECT *,
            (row_number() OVER (PARTITION BY id_a ORDER BY similarity DESC, id_b))::INT AS rank
        FROM pairs WHERE {condition} QUALIFY rank <= {k})"""


def top_ten(condition: str = "true") -> str:
    """Build ``lists``: each user's top ten unrated items in ``scores`` matching ``condition``."""
    return f"""lists AS (
        SELECT u, (row_number() OVER (PARTITION BY u ORDER BY score DESC, i))::INT AS rank, i, score
        FROM scores ANTI JOIN r USING (u, i) WHERE {condition} QUALIFY rank <= 10)"""


ITEM_NEIGHBORS = f"{cosine()}, {top_k_neighbors(50, 'similarity > 0.3')}"

KNN_SCORES = f"""scores AS (
    SELECT u, id_a AS i, {rounded(WEIGHTED_MEAN)} AS score, count(*)::INT AS n_neighbors
    FROM neighbors JOIN r ON r.i = id_b GROUP BY u, id_a)"""

CITY_BLOCK_ESTIMATES = """estimates AS (
    SELECT u, i, sum(weight * rating) / sum(weight) AS score
    FROM (
        SELECT c.u, c.i, r.rating, 1 / (1 + a.n + b.n - 2 * coalesce(n_common, 0)) AS weight
        FROM cells c JOIN r ON r.u = c.u JOIN raters a ON a.i = c.i JOIN raters b ON b.i = r.i
        LEFT JOIN common ON id_a = c.i AND id_b = r.i)
    GROUP BY ALL HAVING count(*) >= 2)"""

ITEM_PEARSON_ESTIMATES = f"""{pearson("i", "u")},
estimates AS (
    SELECT u, id_a AS i, {CLAMPED_MEAN} AS score FROM pairs JOIN r ON r.i = id_b
    WHERE similarity IS NOT NULL GROUP BY u, id_a HAVING {HAS_SIGNED_MEAN})"""

USER_ESTIMATES = f"""{pearson("u", "i")}, {top_k_neighbors(3)},
estimates AS (
    SELECT id_a AS u, i, {CLAMPED_MEAN} AS score FROM neighbors JOIN r ON r.u = id_b
    GROUP BY id_a, i HAVING {HAS_SIGNED_MEAN})"""

BASKETS = """baskets AS (
    SELECT line_no AS b,
        list_sort(list_distinct(list_filter(string_split(line, ','), lambda p: p <> ''))) AS items
    FROM basket_lines),
sales AS (SELECT b, unnest(items) AS item FROM baskets)"""


def frequent_itemsets(
    source: str = "sales", min_support: str = "2", max_size: int | None = 5
) -> str:
    """Build ``frequent`` (itemsets) and ``held`` (their baskets) from a ``(b, item)`` table."""
    return f"""kept AS (
        SELECT b, item FROM {source}
        QUALIFY count(*) OVER (PARTITION BY item) >= greatest(3, {min_support})),
    held AS (
        SELECT b, [item] AS itemset FROM kept
        UNION ALL
        SELECT b, longer FROM (
            SELECT b, list_append(itemset, item) AS longer,
                count(*) OVER (PARTITION BY itemset, item) AS n
            FROM held JOIN kept USING (b)
            WHERE item > itemset[-1] {f"AND len(itemset) < {max_size}" if max_size else ""})
        WHERE n >= {min_support}),
    frequent AS (SELECT itemset, count(*) AS support FROM held GROUP BY ALL)"""


RULES = """splits AS (
    SELECT itemset, support,
        list_filter(itemset, lambda item, place: (mask >> (place - 1)) & 1 = 1) AS lhs,
        list_filter(itemset, lambda item, place: (mask >> (place - 1)) & 1 = 0) AS rhs
    FROM (SELECT *, unnest(range(1, (1 << len(itemset)) - 1)) AS mask FROM frequent)),
candidates AS (
    SELECT s.*, array_to_string(lhs, ',') AS antecedent, array_to_string(rhs, ',') AS consequent,
        f.support AS antecedent_support, s.support / f.support AS confidence
    FROM splits s JOIN frequent f ON f.itemset = s.lhs),
rules AS (SELECT * FROM candidates WHERE 10 * support >= antecedent_support)"""
