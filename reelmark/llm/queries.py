"""Queries that apply the operators to the corpus tables. Each takes ``(spark, data_dir)``.

Where a result or some of its columns can be expressed in SQL, the DuckDB equivalent follows the query.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2

from reelmark.llm import (
    bpe,
    embedding_dedup,
    exact_dedup,
    language_id,
    lm_scoring,
    mixing,
    passages,
    quality,
    simhash,
    token_files,
)
from reelmark.llm.corpus import Corpus, in_fold
from reelmark.storage.scratch import scratch_path

# Weights assigned round-robin to the sources, in name order.
SOURCE_WEIGHT_CYCLE = (1, 2, 3)

# This fold is excluded from training so that models can be evaluated on it.
HELD_OUT_FOLD = 2
CLASSIFIER_FOLDS = 4
LANGUAGE_MODEL_FOLDS = 7

# End-of-document token id in the token files.
END_ID = 2


def _is_held_out(n_folds: int) -> Column:
    return in_fold(HELD_OUT_FOLD, n_folds).alias("held_out")


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group after whitespace normalization."""
    return exact_dedup.find_exact_duplicates(Corpus(spark, data_dir).documents).drop(
        "variant"
    )


EXACT_DUPLICATE_GROUPS_SQL = r"""
WITH normalized AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents
)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id IS NOT DISTINCT FROM min(doc_id) OVER copies AS kept, sha256(text) AS text_sha256
FROM normalized
WINDOW copies AS (PARTITION BY text)
"""


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return simhash.find_near_duplicates(Corpus(spark, data_dir).documents).drop(
        "group", "variant"
    )


def texts_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the passages each document repeats from earlier ones, and its text with them removed."""
    return passages.remove_repeated_passages(Corpus(spark, data_dir).documents)


def embedding_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count and group, based on cosine similarity."""
    return embedding_dedup.find_embedding_duplicates(Corpus(spark, data_dir).embeddings)


def fit_corpus_quality_model(corpus: Corpus) -> quality.QualityModel:
    """Fit the quality classifier on the corpus labels, excluding the held-out fold."""
    return quality.fit_quality_model(
        corpus.documents, corpus.labels.filter(~_is_held_out(CLASSIFIER_FOLDS))
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with the k-nearest-neighbors classifier."""
    corpus = Corpus(spark, data_dir)
    scores = quality.compute_quality_scores(
        corpus.documents, fit_corpus_quality_model(corpus)
    )
    return scores.select("doc_id", _is_held_out(CLASSIFIER_FOLDS), "score", "predicted")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, flagging poor matches as ``rejected``."""
    docs = Corpus(spark, data_dir).documents
    held_out = _is_held_out(CLASSIFIER_FOLDS)
    predictions = language_id.identify_languages(
        docs, language_id.fit_language_models(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id",
        held_out,
        col("closest").alias("lang_pred"),
        "score",
        "cross_entropy",
        "rejected",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document under unigram and maximum-entropy language models trained on the corpus."""
    return lm_scoring.score_documents(
        Corpus(spark, data_dir).documents, _is_held_out(LANGUAGE_MODEL_FOLDS)
    )


# DuckDB has no CRC-32 function, so it is computed bit by bit; 3988292384 is the reflected polynomial.
WORD_COUNT_SCORES_SQL = r"""
WITH checksums AS (
    SELECT doc_id, text, xor(4294967295, list_reduce(
        flatten([[ascii(digit), 0, 0, 0, 0, 0, 0, 0]::BIGINT[] FOR digit IN string_split(doc_id::VARCHAR, '')]),
        lambda crc, byte: xor(xor(crc, byte) >> 1, (xor(crc, byte) & 1) * 3988292384), 4294967295)) AS crc32
    FROM documents
), tokens AS (
    SELECT doc_id, crc32 % 7 = 2 AS held_out, unnest(list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'), '')) AS token
    FROM checksums
), counts AS (
    SELECT token, count(*) AS n FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(n), 0)::BIGINT AS train_tokens, count(*) AS n_distinct FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(n) AS n_known, train_tokens,
       sum(log10((coalesce(n, 0) + 1) / (train_tokens + n_distinct + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY ALL
"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words to sample from each document for a data mix the same size as the corpus."""
    return mixing.plan_mix(
        Corpus(spark, data_dir).documents, mixing.weight_cyclically(SOURCE_WEIGHT_CYCLE)
    )


SOURCE_TARGETS_SQL = r"""
WITH sized AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size FROM documents
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1 AS weight
    FROM sized GROUP BY source
), levels AS (
    SELECT (3 * sum(source_size) OVER not_full - 2 * sum(source_size) OVER ()) / sum(weight) OVER not_full AS level
    FROM sources WINDOW not_full AS (ORDER BY source_size / weight DESC)
)
SELECT doc_id, size, source_size, least(3 * source_size, weight * (SELECT max(level) FROM levels)) AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""


def with_token_digests(tokenized: DataFrame) -> DataFrame:
    """Add SHA-256 digests to the output of :func:`bpe.encode_and_decode` and drop the decoded text."""
    digests = [
        sha2(column, 256).alias(f"{column}_sha256") for column in ("ids", "decoded")
    ]
    return tokenized.select("doc_id", "n_tokens", *digests, "ids")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with digests of its token ids and decoded text."""
    return with_token_digests(
        bpe.encode_and_decode(Corpus(spark, data_dir).documents)
    ).drop("ids")


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, and read back each document's offset, length and checksum."""
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(Corpus(spark, data_dir).documents, path, END_ID)
    stored = token_files.read_token_files(spark, path)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))
