"""DuckDB SQL equivalents of the ``ratings`` queries."""

from tastemill.queries import common_sql as sql

AVERAGED_RATINGS = sql.statement(
    sql.LOG,
    "SELECT user_id, movie_id, avg(rating) AS rating, count(*) AS n_rows FROM log GROUP BY ALL",
)

USER_MEANS = sql.statement(
    sql.LOG,
    """SELECT user_id, count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies,
        avg(rating) AS user_mean
    FROM log GROUP BY ALL""",
)

MOVIE_RATER_COUNTS = sql.statement(
    sql.LOG,
    sql.TITLES,
    """SELECT coalesce(i, log.movie_id) AS movie_id, title, i IS NOT NULL AS in_catalog,
        count(rating) AS n_ratings, count(DISTINCT user_id) AS n_raters, avg(rating) AS mean_rating
    FROM catalog FULL JOIN log ON log.movie_id = i GROUP BY ALL""",
)

CENTERED_RATINGS = sql.statement(
    sql.LOG,
    f"""SELECT user_id, movie_id, rating, avg(rating) OVER (PARTITION BY user_id) AS user_mean,
        {sql.rounded("rating - user_mean", 9)} AS centered,
        count(*) OVER (PARTITION BY movie_id) AS n_ratings
    FROM log""",
)

ITEM_VECTORS = sql.statement(
    sql.FROM_PREFERENCES,
    sql.CENTERED,
    f"""SELECT i AS item_id, count(*) AS n_raters, list(u ORDER BY u) AS user_ids,
        list({sql.rounded("d", 9)} ORDER BY u) AS centered,
        list({sql.rounded("mean", 9)} ORDER BY u) AS user_means
    FROM centered GROUP BY i""",
)

FIRST_RATINGS = sql.statement(
    sql.FROM_FILES,
    "SELECT u AS user_id, i AS movie_id, rating FROM r ORDER BY ALL LIMIT 10",
)

USER_MOVIE_GRID = sql.statement(
    sql.FROM_FILES,
    "cells AS (SELECT u, unnest((SELECT list(i) FROM catalog)) AS i FROM r GROUP BY u)",
    """SELECT u AS user_id, i AS movie_id, coalesce(r.rating, 0.0) AS rating,
        (r.rating IS NULL)::INT AS is_predicted
    FROM cells LEFT JOIN r USING (u, i)""",
)
