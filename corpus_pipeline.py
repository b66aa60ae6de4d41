"""Preprocess raw documents into token ids for training: filter, deduplicate, mix and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory. All but the last
return rows of ``docs`` unmodified, preserving extra columns of any name. Empty input yields empty output.
"""

import argparse
import functools

from pyspark.sql import DataFrame, SparkSession

from reelmark.llm import bpe, exact_dedup, mixing, quality, queries, simhash
from reelmark.llm.corpus import Corpus
from reelmark.session import get_or_create_session
from reelmark.storage.files import publishing
from reelmark.storage.scratch import IterationCheckpoint, clean_up_shuffle_files


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier trained on the corpus labels, including null and wordless texts."""
    return quality.drop_low_quality_documents(
        docs, queries.fit_corpus_quality_model(Corpus(spark, sf_dir))
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the smallest id (nulls last). Null text is treated as empty."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop SimHash near-duplicates, keeping the row with the smallest id (nulls last) in each cluster."""
    return simhash.drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to its target weight. Repeated rows keep their id."""
    return mixing.mix_sources(
        docs, mixing.weight_cyclically(queries.SOURCE_WEIGHT_CYCLE)
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row, including duplicates, into packed ``ids``, with digests of the ids and the decoded text."""
    return queries.with_token_digests(bpe.encode_and_decode(docs))


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_to_weights),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents, checkpointing each stage's output to Parquet for the next."""
    docs = Corpus(spark, sf_dir).documents
    checkpoint = IterationCheckpoint()
    for _, stage in STAGES:
        docs = checkpoint.replace_by_result(
            spark, functools.partial(stage, spark, docs, sf_dir)
        )
        clean_up_shuffle_files(spark)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("corpus", help="folder of the corpus's Parquet tables")
    parser.add_argument("output", help="new Parquet folder for the encoded documents")
    args = parser.parse_args()
    spark = get_or_create_session("corpus pipeline")
    with publishing(spark, args.output) as staging_dir:
        run(spark, args.corpus).write.mode("append").parquet(staging_dir)


if __name__ == "__main__":
    main()
