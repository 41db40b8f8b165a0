"""DuckDB SQL equivalents of the ``recommendations`` queries."""

from tastemill.queries import common_sql as sql

_IN_CATALOG = "i IN (SELECT i FROM catalog)"
_ROUNDED = f"scores AS (SELECT u, i, {sql.rounded('score')} AS score FROM estimates)"
_ITEM_LISTS = "SELECT u AS user_id, rank, i AS item_id, score FROM lists"
_LOG_SCORES = f"{sql.FROM_LOG}, {sql.ITEM_NEIGHBORS}, {sql.KNN_SCORES}"
_POOLED = f"""pooled AS (
    SELECT id_a AS i, {sql.rounded(sql.WEIGHTED_MEAN)} AS score,
        count(DISTINCT id_b)::INT AS n_neighbors, count(*) AS n_ratings
    FROM neighbors JOIN r ON r.i = id_b GROUP BY id_a)"""

NEIGHBORHOOD_LISTS = sql.statement(
    _LOG_SCORES,
    sql.TITLES,
    sql.top_ten(_IN_CATALOG),
    "SELECT u AS user_id, rank, i AS movie_id, title, score FROM lists JOIN catalog USING (i)",
)

CATALOG_COVERAGE = sql.statement(
    _LOG_SCORES,
    sql.TITLES,
    sql.top_ten(_IN_CATALOG),
    """SELECT i AS movie_id, (SELECT count(*) FROM lists WHERE lists.i = c.i) AS n_recommended,
        (SELECT count(*) FROM r WHERE r.i = c.i) AS n_raters
    FROM catalog c""",
)

NEIGHBORHOOD_PREDICTIONS = sql.statement(
    sql.FROM_PREFERENCES,
    sql.ITEM_NEIGHBORS,
    sql.KNN_SCORES,
    "SELECT u AS user_id, i AS item_id, score, n_neighbors FROM scores ANTI JOIN r USING (u, i)",
)

POOLED_SCORES = sql.statement(
    sql.FROM_LOG,
    sql.ITEM_NEIGHBORS,
    _POOLED,
    "SELECT i AS movie_id, score, n_neighbors, n_ratings FROM pooled",
)

REQUESTED_USER_PREDICTIONS = sql.statement(
    _LOG_SCORES,
    sql.TITLES,
    f"""SELECT u AS user_id, i AS movie_id, score FROM scores ANTI JOIN r USING (u, i)
    WHERE {_IN_CATALOG} AND u IN (SELECT user_id FROM rec_requests)""",
)

REQUESTED_NEIGHBORS = sql.statement(
    sql.FROM_LOG,
    sql.ITEM_NEIGHBORS,
    """SELECT DISTINCT user_id, movie_id, id_b AS neighbor_id, similarity
    FROM rec_requests JOIN neighbors ON id_a = movie_id WHERE user_id IS NOT NULL""",
)

RUNNING_SCORES = sql.statement(
    sql.FROM_LOG,
    sql.ITEM_NEIGHBORS,
    f"""SELECT user_id, movie_id, (row_number() OVER steps)::INT AS step, id_b AS neighbor_id,
        similarity, rating,
        sum({sql.WEIGHT} * rating) OVER steps / sum({sql.WEIGHT}) OVER steps AS score
    FROM (SELECT DISTINCT user_id, movie_id FROM rec_requests)
    JOIN neighbors ON id_a = movie_id JOIN r ON u = user_id AND i = id_b
    WINDOW steps AS (PARTITION BY user_id, movie_id ORDER BY rank DESC)""",
)

SERVED_LISTS = sql.statement(
    _LOG_SCORES,
    "asked AS (SELECT DISTINCT request_id, user_id AS u, how_many FROM rec_requests)",
    """charted AS (
        SELECT asked.*, movie_id AS i, NULL, score, 'chart'
        FROM asked JOIN hot_movies ON isfinite(score))""",
    """offers AS (
        SELECT asked.*, i, score, score AS merit, 'model' AS source FROM asked JOIN scores USING (u)
        UNION ALL
        SELECT * FROM charted ANTI JOIN scores USING (u, i))""",
    """SELECT request_id, (row_number() OVER places)::INT AS rank, i AS movie_id, score, source
    FROM offers ANTI JOIN r USING (u, i)
    WINDOW places AS (PARTITION BY request_id ORDER BY source DESC, merit DESC, i)
    QUALIFY rank <= coalesce(how_many, 10)""",
)

ITEM_PEARSON_LISTS = sql.statement(
    sql.FROM_PREFERENCES,
    sql.ITEM_PEARSON_ESTIMATES,
    _ROUNDED,
    sql.top_ten(),
    _ITEM_LISTS,
)

POOLED_LISTS = sql.statement(
    sql.FROM_FILES,
    sql.ITEM_NEIGHBORS,
    _POOLED,
    f"scores AS (SELECT u, i, score FROM (SELECT DISTINCT u FROM r) JOIN pooled ON {_IN_CATALOG})",
    sql.top_ten(),
    "SELECT u AS user_id, rank, i AS movie_id, score FROM lists",
)

FIVE_NEIGHBOR_SCORES = sql.statement(
    sql.FROM_FILES,
    sql.cosine(scale=2),
    sql.top_k_neighbors(5, "similarity > 0.1"),
    sql.KNN_SCORES,
    f"SELECT u AS user_id, i AS movie_id, score FROM scores WHERE {_IN_CATALOG}",
)

COMPLETED_MATRIX = sql.statement(
    sql.FROM_FILES,
    sql.ITEM_NEIGHBORS,
    sql.KNN_SCORES,
    f"""SELECT u AS user_id, i AS movie_id, coalesce(r.rating, score) AS rating,
        (r.rating IS NULL)::INT AS is_predicted
    FROM r FULL JOIN scores USING (u, i) WHERE {_IN_CATALOG}""",
)

CITY_BLOCK_LISTS = sql.statement(
    sql.FROM_PREFERENCE_FILE,
    sql.CO_COUNTS,
    "cells AS (SELECT u, id_b AS i FROM r JOIN common ON id_a = r.i EXCEPT SELECT u, i FROM r)",
    sql.CITY_BLOCK_ESTIMATES,
    _ROUNDED,
    sql.top_ten(),
    _ITEM_LISTS,
)

REQUESTED_CITY_BLOCK_LISTS = sql.statement(
    sql.FROM_LOG,
    sql.CO_COUNTS,
    """asked AS (
        SELECT DISTINCT request_id, user_id AS u, coalesce(how_many, 10) AS n FROM rec_requests)""",
    """cells AS (
        SELECT u, id_b AS i FROM r JOIN common ON id_a = r.i WHERE u IN (SELECT u FROM asked)
        EXCEPT SELECT u, i FROM r)""",
    sql.CITY_BLOCK_ESTIMATES,
    _ROUNDED,
    """SELECT request_id,
        (row_number() OVER (PARTITION BY request_id ORDER BY score DESC, i))::INT AS rank,
        i AS movie_id, score
    FROM scores JOIN asked USING (u) QUALIFY rank <= n""",
)

USER_BASED_LISTS = sql.statement(
    sql.FROM_PREFERENCE_FILE, sql.USER_ESTIMATES, _ROUNDED, sql.top_ten(), _ITEM_LISTS
)
