"""Shared SQL fragments for the DuckDB queries, mostly common table expressions (CTEs)."""


def parse_integer_sql(text: str) -> str:
    """Build SQL that strictly parses a string as a 64-bit integer, yielding null if invalid."""
    return f"(CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN try_cast({text} AS BIGINT) END)"


def parse_decimal_sql(text: str) -> str:
    """Build SQL that parses an integer with an optional fractional part as a double, yielding null if invalid."""
    return (
        rf"(CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+(\.[0-9]+)?') "
        f"AND try_cast(split_part({text}, '.', 1) AS BIGINT) IS NOT NULL THEN try_cast({text} AS DOUBLE) END)"
    )


def parse_catalog_date_sql(text: str) -> str:
    """Build SQL that parses a date string such as 9-Mar-1994, yielding null if invalid."""
    return (
        f"(CASE WHEN regexp_full_match({text}, '[0-9]{{1,2}}-[A-Za-z]{{3}}-[0-9]{{4}}') "
        f"THEN try_strptime({text}, '%d-%b-%Y')::DATE END)"
    )


def latest_ratings_sql(table: str) -> str:
    """Build a subquery that selects the latest valid rating per user and movie from ``table``."""
    return f"""(
        SELECT user_id, movie_id, rating, rated_at FROM {table} WHERE rating BETWEEN 1 AND 5
        QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, rating DESC) = 1
    )"""


RATED_DAY = "(DATE '1970-01-01' + floor(rated_at / 86400)::INT)"
RATED_MONTH = f"strftime({RATED_DAY}, '%Y-%m')"

VALID_CTE = "valid AS (SELECT * FROM ratings WHERE rating BETWEEN 1 AND 5)"
DATED_CTE = "dated AS (SELECT * FROM ratings WHERE rating BETWEEN 1 AND 5 AND rated_at IS NOT NULL)"
LATEST_CTE = f"latest AS {latest_ratings_sql('ratings')}"
LINKS_CTE = "links AS (SELECT DISTINCT user_id, movie_id FROM ratings WHERE rating BETWEEN 1 AND 5)"
VALID_FEED_CTE = (
    "valid_feed AS (SELECT * FROM rating_feed WHERE rating BETWEEN 1 AND 5)"
)
ALL_RATINGS_CTE = """everything AS (
    SELECT user_id, movie_id, rating, rated_at, NULL::INT AS batch_no FROM ratings
    UNION ALL SELECT user_id, movie_id, rating, rated_at, batch_no FROM rating_feed)"""
TOTALS_CTE = """totals AS (
    SELECT movie_id, count(*) AS n_ratings, sum(rating)::BIGINT AS rating_sum, sum(rating) / count(*) AS avg_rating
    FROM ratings WHERE rating BETWEEN 1 AND 5 GROUP BY movie_id)"""
MOVIE_GENRES_CTE = """movie_genres AS (
    SELECT movie_id, title, genre, flag_index FROM movies JOIN genres ON genre_flags[flag_index + 1] = 1)"""

TAB_SPLIT_CTE = (
    "tabbed AS (SELECT *, string_split(line, chr(9)) AS f FROM rating_lines)"
)
WHITESPACE_FIELDS = r"regexp_extract_all(line, '[^ \t\n\x0B\f\r]+')"
STRICT_PARSE_CTE = f"""{TAB_SPLIT_CTE}, numbers AS (
    SELECT *, {parse_integer_sql('f[1]')} AS user_id, {parse_integer_sql('f[2]')} AS movie_id,
           {parse_integer_sql('f[3]')} AS rating, {parse_integer_sql('f[4]')} AS rated_at
    FROM tabbed),
checked AS (
    SELECT *, CASE WHEN trim(line, ' ' || chr(9)) = '' THEN 'blank'
                   WHEN len(f) <> 4 THEN 'field_count'
                   WHEN user_id IS NULL OR movie_id IS NULL OR rating IS NULL OR rated_at IS NULL THEN 'not_integer'
                   WHEN rating NOT BETWEEN 1 AND 5 THEN 'out_of_range' ELSE 'ok' END AS status
    FROM numbers)"""

_PIPE_SPLIT_SUBQUERY = f"""(
    SELECT *, {parse_integer_sql('f[1]')} AS movie_id FROM (SELECT line_id, string_split(line, '|') AS f FROM movie_lines))"""
TITLES_CTE = f"""titles AS (
    SELECT movie_id, arg_max(f[2], line_id) AS title, count(*) AS n_lines
    FROM {_PIPE_SPLIT_SUBQUERY} WHERE len(f) >= 2 AND movie_id IS NOT NULL GROUP BY movie_id)"""
DELIVERED_MOVIES_CTE = f"""delivered AS (
    SELECT movie_id, nullif(f[2], '') AS title, nullif(f[3], '') AS release_date, nullif(f[4], '') AS video_date,
           nullif(f[5], '') AS url, try_cast(f[6:] AS INT[]) AS genre_flags
    FROM {_PIPE_SPLIT_SUBQUERY} WHERE len(f) = 24 AND movie_id IS NOT NULL AND list_has_all(['0', '1'], f[6:])
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY line_id DESC) = 1)"""
