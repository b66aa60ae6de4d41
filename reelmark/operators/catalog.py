"""Enrich DataFrames with movie catalog metadata: title, genres and release year."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    concat,
    expr,
    lit,
    posexplode,
    regexp_extract_all,
    transform,
    try_element_at,
    when,
    year,
)

from reelmark.errors import DataError, MissingTitleError
from reelmark.functions.dates import parse_catalog_date
from reelmark.operators.ranking import Order, top_n
from reelmark.operators.skew import can_broadcast
from reelmark.storage.scratch import materialize_with_metrics

# Each genre maps to a flag in a catalog row, so a longer list indicates invalid input.
MAX_GENRES = 1_000


def with_titles(df: DataFrame, movies: DataFrame) -> DataFrame:
    """Add each movie's ``title``, or null if the movie is missing from the catalog."""
    return df.join(movies.select("movie_id", "title"), "movie_id", "left")


def materialize_with_titles(df: DataFrame, movies: DataFrame) -> DataFrame:
    """Apply :func:`with_titles` to a DataFrame that may be much smaller than the catalog.

    The input is materialized and counted. If its ids can be broadcast, a semi join prefilters the catalog.
    """
    materialized, metrics = materialize_with_metrics(df)
    if can_broadcast(metrics["n_rows"], 1):
        movies = movies.join(
            broadcast(materialized.select("movie_id")), "movie_id", "left_semi"
        )
    return with_titles(materialized, movies)


def top_movies(df: DataFrame, movies: DataFrame, n: int, order: Order) -> DataFrame:
    """Return the top ``n`` movies with their rank (``place``) and ``title``.

    The catalog is filtered to these ids without a shuffle; both broadcasts hold ``n`` rows.
    """
    top = top_n(df, n, order)
    titles = movies.select("movie_id", "title").join(
        broadcast(top), "movie_id", "left_semi"
    )
    return top.join(broadcast(titles), "movie_id", "left")


def title_or_id() -> Column:
    """Return a movie's display name: its ``title``, falling back to a label like ``movie 42``."""
    return coalesce("title", concat(lit("movie "), "movie_id"))


def require_titles(df: DataFrame) -> None:
    """Raise :class:`MissingTitleError` if any ``title`` is null."""
    if untitled := df.filter("title IS NULL").first():
        raise MissingTitleError(
            f"movie {untitled.movie_id} has no title in the catalogue"
        )


def movie_genres(movies: DataFrame, genres: DataFrame) -> DataFrame:
    """Explode each movie into one row per genre flag set to 1, adding ``genre`` and ``flag_index``."""
    flags = movies.select("*", posexplode("genre_flags").alias("flag_index", "flag"))
    return (
        flags.filter("flag = 1").join(genres, "flag_index").drop("flag", "genre_flags")
    )


def has_genre_flag(flag_index: int) -> Column:
    """Check whether ``genre_flags`` is 1 at ``flag_index``; false if the array is null or too short."""
    return expr(f"get(genre_flags, {flag_index}) <=> 1")


def genre_flag_indices() -> Column:
    """Return the indices where ``genre_flags`` is 1, or an empty array if it is null."""
    positions = transform("genre_flags", lambda flag, index: when(flag == 1, index))
    return coalesce(array_compact(positions), array())


def genre_names(genres: DataFrame) -> Column:
    """Return the names of the genres set in ``genre_flags``, in flag order."""
    names = [
        when(has_genre_flag(row.flag_index), row.genre)
        for row in _collect_sorted_genres(genres)
    ]
    return array_compact(array(*names).cast("array<string>"))


def broadcast_genres(genres: DataFrame) -> DataFrame:
    """Validate the size of the genre table and mark it for broadcast."""
    _collect_sorted_genres(genres)
    return broadcast(genres)


class GenreColumns:
    """Boolean indicator columns, one per genre, for aggregating all genres in a single pass."""

    def __init__(self, genres: DataFrame) -> None:
        self._listed = {
            f"in_genre_{index}": row
            for index, row in enumerate(_collect_sorted_genres(genres))
        }

    @property
    def genres(self) -> dict[str, str]:
        """Mapping of column name to genre name, in flag order."""
        return {column: row.genre for column, row in self._listed.items()}

    def of(self, movies: DataFrame) -> DataFrame:
        """Select ``movie_id`` and the genre indicator columns."""
        return movies.select(
            "movie_id",
            *(
                has_genre_flag(row.flag_index).alias(name)
                for name, row in self._listed.items()
            ),
        )


def _collect_sorted_genres(genres: DataFrame) -> list[Row]:
    genre_rows = genres.orderBy("flag_index", "genre").take(MAX_GENRES + 1)
    if len(genre_rows) > MAX_GENRES:
        raise DataError(f"the genre list has more than {MAX_GENRES} rows")
    return genre_rows


def release_year() -> Column:
    """Return the year of ``release_date``, falling back to the last parenthesized four-digit number in ``title``."""
    title_years = regexp_extract_all("title", lit(r"\(([0-9]{4})\)"), 1)
    date_year = year(parse_catalog_date(col("release_date")))
    return coalesce(date_year, try_element_at(title_years, lit(-1)).cast("int"))
