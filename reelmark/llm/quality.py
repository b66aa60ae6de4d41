"""A k-nearest-neighbors classifier for document quality.

Each text is a bag of terms: hashed words, word shapes and consecutive word repeats. Latent semantic
analysis (Deerwester et al., 1990) on a bounded sample of labelled texts produces a space of a few
dozen dimensions. The training vectors are broadcast, and each task runs an exact search against
all of them, one block of documents at a time. Scoring needs no shuffle.
"""

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, xxhash64

from reelmark.llm.arrays import (
    SLICE_BYTES,
    iter_bounded_slices,
    byte_lengths,
    flatten,
    unflatten,
)
from reelmark.llm.corpus import ModelBroadcast, doc_id
from reelmark.llm.words import WordSpans

# Maximum number of training examples. Each takes 4 KB while fitting and 200 bytes in the model.
MAX_EXAMPLES = 8_192

DIMENSIONS = 48
NEIGHBORS = 9
ACCEPT_THRESHOLD = 0.7

# Byte classes for word shape features; the remaining ASCII symbols form one additional class.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".,;:'\"()-",
    bytes(range(128, 256)),
)
_N_BYTE_CLASSES = len(_BYTE_CLASSES) + 1
_BYTE_TO_CLASS = sum(
    class_id * np.isin(np.arange(256), list(members))
    for class_id, members in enumerate(_BYTE_CLASSES, 1)
)

_LONG_WORD_BYTES = 5
_N_WORD_SHAPES = 2 * _N_BYTE_CLASSES**3
_REPEATED_WORD_TERM = _N_WORD_SHAPES
_N_TERMS = 1_024

# Documents per block when computing cosine similarities.
_BLOCK_ROWS = 128

# Similarities are quantized to multiples of 2 ** -_COSINE_BITS, which exceeds their floating-point error.
_COSINE_BITS = 30


class QualityModel(NamedTuple):
    """The LSA ``projection``, with the unit ``vectors`` and ``labels`` of the training examples."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbors: int

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the similarity-weighted mean label of each text's nearest neighbors."""
        terms = _compute_term_weights(texts)
        if not len(self.labels):
            return terms.any(axis=1).astype(float)
        vectors = _normalize_rows(terms @ self.projection)
        scores = np.full(len(texts), self.labels.mean())
        for start in range(0, len(texts), _BLOCK_ROWS):
            block = slice(start, start + _BLOCK_ROWS)
            neighbor_indices, similarities = self._nearest(vectors[block])
            # Weight by the odds of the similarity so a few close neighbors outweigh many distant ones.
            weights = similarities / (1.01 - similarities)
            total_weight = weights.sum(axis=1)
            np.divide(
                (weights * self.labels[neighbor_indices]).sum(axis=1),
                total_weight,
                out=scores[block],
                where=total_weight > 0,
            )
        return np.where(terms.any(axis=1), scores, 0.0)

    def _nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return nearest-neighbor indices and cosine similarities, clipped at 0. Ties go to the later example."""
        n_examples = len(self.labels)
        sort_keys = ((vectors * 2.0**_COSINE_BITS) @ self.vectors.T).astype(np.int64)
        sort_keys *= n_examples
        sort_keys += np.arange(n_examples)
        top_k_start = max(0, n_examples - self.neighbors)
        sort_keys.partition(top_k_start, axis=1)
        similarities, neighbor_indices = np.divmod(
            np.sort(sort_keys[:, top_k_start:], axis=1), n_examples
        )
        return neighbor_indices, np.maximum(similarities, 0) / 2.0**_COSINE_BITS


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    dimensions: int = DIMENSIONS,
    neighbors: int = NEIGHBORS,
) -> QualityModel:
    """Fit the model on at most ``max_examples`` labelled documents, sampled by a hash of their ids.

    ``labels`` has ``doc_id`` and ``quality``. Labels other than 0 and 1, null ids and texts with no words are
    skipped. Multiple labels for one id are averaged, and an id with multiple texts contributes one example.
    """
    if min(max_examples, dimensions, neighbors) < 1:
        raise ValueError(
            "the numbers of examples, dimensions and neighbours must be positive"
        )

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in _iter_batch_slices(batch["text"]):
                terms = _compute_term_weights(batch["text"][row_slice])
                packed = unflatten(terms.ravel(), np.arange(len(terms) + 1) * _N_TERMS)
                yield batch[row_slice].drop_columns("text").append_column(
                    "terms", packed
                )

    mean_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy(doc_id())
        .agg(avg("quality").alias("label"))
    )
    matched_labels = mean_labels.join(
        docs.select(doc_id()).distinct(), "doc_id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    examples = (
        docs.select(doc_id(), "text")
        .join(broadcast(sampled_labels), "doc_id")
        .mapInArrow(extract_features, "doc_id BIGINT, label DOUBLE, terms BINARY")
        .groupBy("doc_id", "label")
        .agg(F.max("terms").alias("terms"))
        .toArrow()
        .sort_by("doc_id")
    )
    terms = flatten(examples["terms"].combine_chunks(), "f4")[0].reshape(-1, _N_TERMS)
    has_words = terms.any(axis=1)
    terms, train_labels = terms[has_words], examples["label"].to_numpy()[has_words]
    projection = _fit_lsa_projection(terms, dimensions)
    return QualityModel(
        projection, _normalize_rows(terms @ projection), train_labels, neighbors
    )


def compute_quality_scores(
    docs: DataFrame, model: QualityModel, threshold: float = ACCEPT_THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1, and ``predicted``, which is 1 if ``score >= threshold``.

    The score depends only on the full, untruncated text, so null ids and duplicate rows are scored normally.
    Null texts and texts with no words score 0. A text similar to no training example gets the mean
    training label, or 1 if the model has no examples. Empty input produces empty output.
    """
    scored = docs.select(
        doc_id(), _build_score_column(docs.sparkSession, model).alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_low_quality_documents(
    docs: DataFrame, model: QualityModel, threshold: float = ACCEPT_THRESHOLD
) -> DataFrame:
    """Keep the rows that :func:`compute_quality_scores` accepts, preserving all columns."""
    return docs.filter(_build_score_column(docs.sparkSession, model) >= threshold)


def _build_score_column(spark: SparkSession, model: QualityModel) -> Column:
    broadcast_model = ModelBroadcast(spark, model)

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_model = broadcast_model.load()
        for texts in batches:
            yield pa.array(
                np.concatenate(
                    [
                        [],
                        *(
                            local_model.scores(texts[row_slice])
                            for row_slice in _iter_batch_slices(texts)
                        ),
                    ]
                )
            )

    return score("text")


def _iter_batch_slices(texts: pa.Array) -> Iterator[slice]:
    return iter_bounded_slices(byte_lengths(texts) + _N_TERMS, SLICE_BYTES)


def _compute_term_weights(texts: pa.Array) -> np.ndarray:
    """Return square-root term frequencies per text. Consecutive word repeats count only as the repeated-word term."""
    words = WordSpans(texts)
    hashes = words.hashes()
    text_indices = np.repeat(np.arange(len(texts)), words.per_text)
    shapes = (words.lengths >= _LONG_WORD_BYTES).astype(np.int64)
    for byte_offsets in (
        words.starts,
        words.starts + words.lengths // 2,
        words.ends - 1,
    ):
        shapes = shapes * _N_BYTE_CLASSES + _BYTE_TO_CLASS[words.data[byte_offsets]]
    hashed_terms = (
        _REPEATED_WORD_TERM
        + 1
        + (hashes % (_N_TERMS - _REPEATED_WORD_TERM - 1)).astype(np.int64)
    )
    terms = np.stack([shapes, hashed_terms])
    terms[
        :,
        1
        + np.flatnonzero(
            (hashes[1:] == hashes[:-1]) & (text_indices[1:] == text_indices[:-1])
        ),
    ] = _REPEATED_WORD_TERM
    counts = np.bincount(
        (terms + text_indices * _N_TERMS).ravel(), minlength=len(texts) * _N_TERMS
    )
    return np.sqrt(counts.astype(np.float32)).reshape(len(texts), _N_TERMS)


def _fit_lsa_projection(terms: np.ndarray, dimensions: int) -> np.ndarray:
    """Return one matrix that applies IDF weighting and projects onto the top right singular vectors."""
    idf = (1 + np.log((1 + len(terms)) / (1 + np.count_nonzero(terms, axis=0)))).astype(
        np.float32
    )
    tfidf = _normalize_rows(terms * idf)
    eigenvalues, eigenvectors = np.linalg.eigh((tfidf.T @ tfidf).astype(np.float64))
    top_indices = np.flatnonzero(eigenvalues > 1e-5 * eigenvalues[-1])[-dimensions:]
    return idf[:, None] * eigenvectors[:, top_indices]


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    matrix /= np.maximum(np.sqrt(np.einsum("ij,ij->i", matrix, matrix)), 1e-30)[:, None]
    return matrix
