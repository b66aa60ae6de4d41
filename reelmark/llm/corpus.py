"""Corpus table readers and row-level helpers shared by several operators."""

import pickle
from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    crc32,
    min_by,
    struct,
    to_json,
    xxhash64,
)

from reelmark.storage.scratch import materialize_with_metrics


@dataclass(frozen=True)
class Corpus:
    """The Parquet tables under ``folder``. A table only needs to exist if it is accessed."""

    spark: SparkSession
    folder: str

    @property
    def documents(self) -> DataFrame:
        """The documents table: ``doc_id``, ``text``, ``lang``, ``source`` and any additional columns."""
        return self.spark.read.parquet(f"{self.folder}/documents.parquet")

    @property
    def labels(self) -> DataFrame:
        """The labels of annotated documents: ``doc_id`` and ``quality`` (1 for good, 0 for bad)."""
        return self.spark.read.parquet(f"{self.folder}/labels.parquet")

    @property
    def embeddings(self) -> DataFrame:
        """The embeddings table: ``vec_id``, ``embedding`` and a ``label`` within which vectors are comparable."""
        return self.spark.read.parquet(f"{self.folder}/embeddings.parquet")


class ModelBroadcast[T]:
    """Broadcasts a bounded-size model with its class definitions, so executors do not need this package."""

    def __init__(self, spark: SparkSession, model: T) -> None:
        self._broadcast = spark.sparkContext.broadcast(cloudpickle.dumps(model))

    def load(self) -> T:
        """Deserialize the model. Call this once per task."""
        return pickle.loads(self._broadcast.value)

    def release(self) -> None:
        """Destroy the broadcast. Call this only when no unevaluated DataFrame depends on it."""
        self._broadcast.destroy()


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def doc_id() -> Column:
    """Return ``doc_id`` cast to ``bigint``, regardless of its stored width."""
    return col("doc_id").cast("bigint").alias("doc_id")


def variant() -> Column:
    """Return a hash of ``text``, used only to distinguish rows with a duplicate or null ``doc_id``."""
    return xxhash64("text").alias("variant")


def with_merge_join_hint(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join, regardless of size, for a DataFrame that grows with the corpus.

    A sort-merge join can spill, and Spark splits its skewed keys as long as both sides are read directly from storage.
    """
    return df.hint("merge")


def deduplicate_by_group(
    docs: DataFrame, dedup_results: DataFrame, group_col: str
) -> DataFrame:
    """Return one row of ``docs``, with all its columns, for each duplicate group in ``group_col``.

    ``dedup_results`` has ``doc_id``, ``variant``, ``kept`` and the group column for every row. If several rows
    of a group are kept because they share its smallest id, a hash of their values breaks the tie.
    """
    keys, metrics = materialize_with_metrics(
        dedup_results.filter("kept")
        .groupBy("doc_id", group_col)
        .agg(F.min("variant").alias("variant"), count("*").alias("n")),
        n_tied=count_if(col("n") > 1),
    )
    keyed_docs = docs.select(doc_id(), variant(), struct("*").alias("row"))
    join_condition = keyed_docs["doc_id"].eqNullSafe(keys["doc_id"]) & (
        keyed_docs["variant"] == keys["variant"]
    )
    deduped = keyed_docs.join(with_merge_join_hint(keys), join_condition, "left_semi")
    if metrics["n_tied"]:
        deduped = deduped.groupBy("doc_id", "variant").agg(
            min_by("row", xxhash64(to_json("row"))).alias("row")
        )
    return deduped.select("row.*")
