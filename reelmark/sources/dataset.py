"""Access to a dataset: a folder with one Parquet table per record type, read with explicit schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reelmark.storage.files import exists

RATING_COLUMNS = ("user_id", "movie_id", "rating", "rated_at")

RATINGS_SCHEMA = "user_id BIGINT, movie_id BIGINT, rating INT, rated_at BIGINT"
FEED_SCHEMA = f"feed_id BIGINT, {RATINGS_SCHEMA}, arrived_at TIMESTAMP, batch_no INT"
MOVIES_SCHEMA = (
    "movie_id BIGINT, title STRING, release_date STRING, video_date STRING, url STRING, "
    "genre_flags ARRAY<INT>"
)
RATERS_SCHEMA = (
    "user_id BIGINT, age INT, gender STRING, occupation STRING, zip_code STRING"
)
GENRES_SCHEMA = "genre STRING, flag_index BIGINT"
OCCUPATIONS_SCHEMA = "occupation STRING"
TARGET_USERS_SCHEMA = "user_id BIGINT"


@dataclass(frozen=True)
class Dataset:
    """The tables under ``folder``. A table only needs to exist if it is read."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        """Return a table's Parquet path, which may be a single file or a folder."""
        return f"{self.folder}/{table}.parquet"

    def lines(self, table: str) -> str:
        """Return the table's raw text folder if it exists, otherwise the path of its Parquet archive."""
        folder = f"{self.folder}/{table}"
        return folder if exists(self.spark, folder) else self.path(table)

    @property
    def ratings(self) -> DataFrame:
        """The stored ratings, including duplicates, updates and invalid values."""
        return self._read("ratings", RATINGS_SCHEMA)

    @property
    def rating_feed(self) -> DataFrame:
        """Incoming ratings, with their arrival time and batch number."""
        return self._read("rating_feed", FEED_SCHEMA)

    @property
    def poll_ratings(self) -> DataFrame:
        """Ratings submitted in open polls by known users and visitors."""
        return self._read("poll_ratings", RATINGS_SCHEMA)

    @property
    def all_ratings(self) -> DataFrame:
        """The union of the stored ratings and the rating feed."""
        return self.ratings.unionByName(self.rating_feed.select(*RATING_COLUMNS))

    @property
    def movies(self) -> DataFrame:
        """The catalogue, one row per movie."""
        return self._read("movies", MOVIES_SCHEMA)

    @property
    def raters(self) -> DataFrame:
        """The profiles, one row per user."""
        return self._read("raters", RATERS_SCHEMA)

    @property
    def genres(self) -> DataFrame:
        """The genres, each with its index in a movie's ``genre_flags``."""
        return self._read("genres", GENRES_SCHEMA)

    @property
    def occupations(self) -> DataFrame:
        """The reference list of occupations, in lowercase."""
        return self._read("occupations", OCCUPATIONS_SCHEMA)

    @property
    def target_users(self) -> DataFrame:
        """The users to generate reports and recommendations for. May contain duplicates."""
        return self._read("target_users", TARGET_USERS_SCHEMA)

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table))
