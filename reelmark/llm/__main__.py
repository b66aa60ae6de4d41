"""Command-line interface for the corpus operators: ``python -m reelmark.llm COMMAND corpus/ output/``."""

import argparse
import inspect
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException

from reelmark.llm import queries
from reelmark.llm.corpus import Corpus
from reelmark.llm.token_files import write_token_files
from reelmark.session import get_or_create_session
from reelmark.storage.files import publishing

QUERIES = {
    "exact-dedup": queries.exact_duplicate_groups,
    "near-dedup": queries.near_duplicate_groups,
    "passage-dedup": queries.texts_without_repeated_passages,
    "embedding-dedup": queries.embedding_duplicate_groups,
    "quality": queries.document_quality,
    "languages": queries.document_languages,
    "lm-scores": queries.language_model_scores,
    "mix": queries.source_mix,
    "bpe": queries.token_round_trip,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code: 1 if the input is missing or the output directory already exists."""
    args = _build_parser().parse_args(argv)
    spark = get_or_create_session(args.command)
    try:
        if args.command in QUERIES:
            with publishing(spark, args.output) as staging_dir:
                QUERIES[args.command](spark, args.corpus).write.mode("append").parquet(
                    staging_dir
                )
        else:
            docs = Corpus(spark, args.corpus).documents
            write_token_files(docs, args.output, args.end_id, args.tokenizer)
    except (FileExistsError, AnalysisException) as error:
        print(f"reelmark.llm {args.command}: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parent_parser = argparse.ArgumentParser(add_help=False)
    parent_parser.add_argument("corpus", help="folder of the corpus's Parquet tables")
    parent_parser.add_argument("output", help="new folder for the result")
    parser = argparse.ArgumentParser(
        prog="reelmark.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, query in QUERIES.items():
        subparsers.add_parser(name, parents=[parent_parser], help=inspect.getdoc(query))
    token_parser = subparsers.add_parser(
        "token-files",
        parents=[parent_parser],
        help="The corpus as compressed token ids.",
    )
    token_parser.add_argument(
        "--end-id",
        type=int,
        default=queries.END_ID,
        help="the id that closes each document",
    )
    token_parser.add_argument(
        "--tokenizer", help="JSON file of a byte-level BPE tokenizer"
    )
    return parser


if __name__ == "__main__":
    sys.exit(main())
