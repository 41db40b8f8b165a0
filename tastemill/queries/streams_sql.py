"""DuckDB SQL queries that reproduce the final results of ``streams``."""

from tastemill.queries import common_sql as sql

INGESTED_LINES = sql.statement(
    sql.RATING_LINES,
    """SELECT line_no,
        CASE WHEN n_fields < 3 THEN 'short' WHEN c.user_id IS NULL THEN 'bad_user'
            WHEN c.movie_id IS NULL THEN 'bad_movie' WHEN c.rating IS NULL THEN 'bad_rating'
            ELSE 'ok' END AS status,
        if(good, c.user_id, NULL) AS user_id, if(good, c.movie_id, NULL) AS movie_id,
        if(good, c.rating, NULL) AS rating
    FROM checked c""",
)

RUNNING_USER_MEANS = sql.statement(
    sql.LOG,
    """SELECT user_id, count(*) AS n_ratings, avg(rating) AS user_mean,
        max(rated_at) AT TIME ZONE 'UTC' AS last_rated_at
    FROM log GROUP BY user_id""",
)

LATEST_RATINGS = sql.statement(
    sql.LOG,
    """SELECT user_id, movie_id, rating, log.rated_at AT TIME ZONE 'UTC' AS rated_at
    FROM log QUALIFY 1 = row_number() OVER (
        PARTITION BY user_id, movie_id ORDER BY log.rated_at DESC NULLS LAST, rating DESC)""",
)

WEEKLY_CHART = sql.statement(
    sql.LOG,
    """totals AS (
        SELECT date_trunc('week', rated_at AT TIME ZONE 'UTC')::DATE AS week_start, movie_id,
            count(DISTINCT user_id) AS n_raters, avg(rating) AS mean_rating
        FROM (SELECT DISTINCT * FROM log WHERE rated_at IS NOT NULL) GROUP BY ALL)""",
    """SELECT week_start,
        (row_number() OVER (PARTITION BY week_start ORDER BY n_raters DESC, movie_id))::INT AS rank,
        movie_id, n_raters, mean_rating
    FROM totals QUALIFY rank <= 10""",
)

CO_RATED_CITY_BLOCK = sql.statement(
    sql.FROM_LOG,
    sql.CO_COUNTS,
    """SELECT id_a, id_b, n_common, 1 / (1 + a.n + b.n - 2 * n_common) AS similarity
    FROM common JOIN raters a ON a.i = id_a JOIN raters b ON b.i = id_b WHERE id_a < id_b""",
)

PAIR_RULES = sql.statement(
    sql.BASKETS,
    sql.frequent_itemsets(max_size=2),
    sql.RULES,
    "SELECT antecedent, consequent, support, confidence FROM rules",
)

STREAMED_PREFERENCES = sql.statement(
    sql.UPDATED_STORE, "SELECT user_id, item_id, rating, line_no FROM updated"
)

REQUEST_ANSWERS = sql.statement(
    sql.FROM_LOG,
    sql.ITEM_NEIGHBORS,
    sql.KNN_SCORES,
    "asked AS (SELECT DISTINCT request_id, user_id AS u, movie_id AS i FROM rec_requests)",
    """SELECT request_id, coalesce(r.rating, score) AS rating,
        CASE WHEN r.rating IS NOT NULL THEN 'rated' WHEN score IS NOT NULL THEN 'model'
            ELSE 'none' END AS source
    FROM asked LEFT JOIN r USING (u, i) LEFT JOIN scores USING (u, i)""",
)
