"""DuckDB SQL equivalents of the ``loading`` queries."""

from tastemill.queries import common_sql as sql

VALID_RATINGS = sql.statement(
    sql.RATING_LINES,
    "SELECT line_no, user_id, movie_id, rating FROM checked WHERE good",
)

FILE_VALIDATION_RESULTS = sql.statement(
    sql.RATING_LINES,
    """SELECT file_name, count(*) AS n_lines, count(*) FILTER (NOT good) AS n_bad,
        min(line_no) FILTER (NOT good) AS first_bad_line_no, bool_and(good) AS accepted
    FROM checked GROUP BY ALL""",
)

CATALOG_TITLES = sql.statement(
    sql.MOVIE_LINES,
    """titled AS (
        SELECT *, CASE WHEN starts_with(rest, '"')
            THEN replace(regexp_extract(rest, '^"((?:[^"]|"")*)', 1), '""', '"')
            ELSE split_part(rest, ',', 1) END AS padded
        FROM listed)""",
    f"SELECT line_no, movie_id, {sql.trimmed('padded')} AS title FROM titled",
)

CURRENT_PREFERENCES = sql.statement(
    sql.FROM_PREFERENCE_FILE, "SELECT u AS user_id, i AS item_id, rating FROM r"
)

ENCODED_RATINGS = sql.statement(
    f"""named AS (
        SELECT line_no, {sql.trimmed("f[1]")} AS user_name, {sql.parse_integer("f[2]")} AS movie_id,
            {sql.parse_finite_number("f[3]")} AS rating
        FROM (SELECT *, string_split(line, ',') AS f FROM named_rating_lines))""",
    """SELECT line_no, user_name, dense_rank() OVER (ORDER BY user_name) - 1 AS user_index,
        movie_id, rating
    FROM named WHERE user_name <> '' AND movie_id IS NOT NULL AND rating IS NOT NULL""",
)

EXTENDED_DICTIONARY = sql.statement(
    sql.CHANGES,
    """users AS (
        SELECT user_id, bool_and(in_file) AS is_new
        FROM (SELECT user_id, false AS in_file FROM preferences
            UNION ALL SELECT user_id, true FROM changes)
        GROUP BY ALL)""",
    """SELECT user_id, row_number() OVER (ORDER BY is_new, user_id) - 1 AS user_index, is_new
    FROM users""",
)

UPDATED_PREFERENCES = sql.statement(
    sql.UPDATED_STORE,
    """SELECT user_id, item_id, rating, CASE WHEN stored IS NULL THEN 'inserted'
        WHEN stored <> rating THEN 'updated' ELSE 'unchanged' END AS status
    FROM updated""",
)

MERGED_RATINGS = sql.statement(
    sql.LOG,
    sql.RATING_LINES,
    """offered AS (
        SELECT user_id, movie_id, rating, rated_at AT TIME ZONE 'UTC' AS rated_at, 'log' AS source
        FROM log
        UNION ALL
        SELECT user_id, movie_id, rating,
            make_timestamp(CASE WHEN seconds BETWEEN 0 AND 9999999999 THEN seconds END * 1000000),
            'file'
        FROM checked WHERE good)""",
    """SELECT * FROM offered QUALIFY 1 = row_number() OVER (
        PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, source, rating DESC)""",
)
