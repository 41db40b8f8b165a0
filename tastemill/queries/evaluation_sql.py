"""DuckDB SQL equivalents of the ``evaluation`` queries."""

from tastemill.queries import common_sql as sql

_FLAGGED = f"""flagged AS (
    SELECT user_id, item_id, rating,
        {sql.draw("'42:r:' || user_id || ':' || item_id")} < 0.7 AS is_train
    FROM preferences WHERE isfinite(rating) AND {sql.draw("'42:u:' || user_id")} < 0.3)"""
_SPLIT = f"""{_FLAGGED},
r AS (SELECT user_id AS u, item_id AS i, rating FROM flagged WHERE is_train),
cells AS (SELECT user_id AS u, item_id AS i, rating AS actual FROM flagged WHERE NOT is_train)"""
_METRICS = """count(actual) AS n_test, count(score) AS n_scored,
    sqrt(avg((score - actual) ^ 2)) AS rmse"""
_ESTIMATE_ERROR = f"SELECT {_METRICS} FROM cells LEFT JOIN estimates USING (u, i)"
_SCORE_ERROR = f"SELECT {_METRICS} FROM cells LEFT JOIN scores USING (u, i)"

HOLDOUT_SPLIT = sql.statement(_FLAGGED, "SELECT * FROM flagged")

BASELINE_ERRORS = sql.statement(
    _SPLIT,
    f"""SELECT 'global_mean' AS model, {_METRICS}
    FROM (SELECT actual, (SELECT avg(rating) FROM r) AS score FROM cells)
    UNION ALL SELECT 'user_mean', {_METRICS}
    FROM cells LEFT JOIN (SELECT u, avg(rating) AS score FROM r GROUP BY u) USING (u)
    UNION ALL SELECT 'item_mean', {_METRICS}
    FROM cells LEFT JOIN (SELECT i, avg(rating) AS score FROM r GROUP BY i) USING (i)""",
)

CITY_BLOCK_ERROR = sql.statement(
    _SPLIT, sql.CO_COUNTS, sql.CITY_BLOCK_ESTIMATES, _ESTIMATE_ERROR
)

ITEM_PEARSON_ERROR = sql.statement(_SPLIT, sql.ITEM_PEARSON_ESTIMATES, _ESTIMATE_ERROR)

ITEM_KNN_ERROR = sql.statement(_SPLIT, sql.ITEM_NEIGHBORS, sql.KNN_SCORES, _SCORE_ERROR)

USER_BASED_ERROR = sql.statement(_SPLIT, sql.USER_ESTIMATES, _ESTIMATE_ERROR)

ERROR_BY_NEIGHBORHOOD_SIZE = sql.statement(
    _SPLIT,
    sql.pearson("u", "i"),
    sql.top_k_neighbors(50),
    "sizes AS (SELECT unnest([3, 5, 10, 20, 50]) AS k)",
    f"""estimates AS (
        SELECT k, id_a AS u, i, {sql.CLAMPED_MEAN} AS score
        FROM neighbors JOIN r ON r.u = id_b JOIN sizes ON rank <= k
        GROUP BY k, id_a, i HAVING {sql.HAS_SIGNED_MEAN})""",
    f"""SELECT k, {_METRICS}
    FROM sizes LEFT JOIN cells ON true LEFT JOIN estimates USING (k, u, i) GROUP BY k""",
)

TOP_TEN_HITS = sql.statement(
    _SPLIT,
    sql.ITEM_NEIGHBORS,
    sql.KNN_SCORES,
    sql.top_ten(),
    """SELECT u AS user_id, count(*) AS n_liked, count(rank) AS n_hits, n_hits / n_liked AS recall
    FROM cells LEFT JOIN lists USING (u, i) WHERE actual >= 4 GROUP BY u""",
)

BACKTEST_ERROR = sql.statement(
    sql.LOG,
    """timed AS (
        SELECT user_id AS u, movie_id AS i, rating,
            rated_at < max(rated_at) OVER () - INTERVAL 720 HOUR AS is_past
        FROM log WHERE rated_at IS NOT NULL)""",
    "r AS (SELECT u, i, avg(rating) AS rating FROM timed WHERE is_past GROUP BY ALL)",
    """cells AS (
        SELECT u, i, avg(rating) AS actual FROM timed ANTI JOIN r USING (u, i) GROUP BY ALL)""",
    sql.ITEM_NEIGHBORS,
    sql.KNN_SCORES,
    _SCORE_ERROR,
)
