"""Byte-level BPE encoding and decoding from a vocabulary file of the tokenizers library.

The vocabulary is broadcast and each partition is processed independently, so there is no shuffle. Token
ids are packed into a binary column as little-endian unsigned 32-bit integers.
"""

import json
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from tokenizers import pre_tokenizers

from reelmark.llm.arrays import (
    flatten,
    concat_segments,
    split_batches_by_bytes,
    unflatten,
)
from reelmark.llm.chunks import (
    BYTE_CHARACTERS,
    ID_TYPE,
    PORTION_BYTES,
    ChunkEncoder,
    is_plain_word,
    read_tokenizer,
)
from reelmark.llm.corpus import ModelBroadcast, doc_id
from reelmark.llm.merge_tree import NO_SYMBOL, MergeRules


class Vocabulary(NamedTuple):
    """BPE lookup tables: byte to token id, merge rules by rank, token id to bytes, and added token to id."""

    byte_ids: np.ndarray
    rules: np.ndarray
    spellings: pa.BinaryArray
    added: dict[str, int]

    @classmethod
    def load(cls, tokenizer_path: str | None = None) -> "Vocabulary":
        """Load the vocabulary from the tokenizer file resolved by :func:`read_tokenizer`."""
        config = json.loads(read_tokenizer(tokenizer_path))
        ids = config["model"]["vocab"]
        added = {token["content"]: token["id"] for token in config["added_tokens"]}
        char_to_byte = {
            character: byte for byte, character in enumerate(BYTE_CHARACTERS)
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        id_to_bytes = {
            id_: bytes(map(char_to_byte.get, token))
            for token, id_ in ids.items()
            if token not in added
        }
        id_to_bytes |= {id_: token.encode() for token, id_ in added.items()}
        return cls(
            np.array([ids[character] for character in BYTE_CHARACTERS]),
            np.array(
                [(ids[left], ids[right], ids[left + right]) for left, right in pairs],
                np.int64,
            ).reshape(-1, 3),
            pa.array(
                [id_to_bytes.get(id_, b"") for id_ in range(max(id_to_bytes) + 2)],
                pa.binary(),
            ),
            added,
        )


class Codec:
    """Per-task BPE encoder and decoder for Arrow batches."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._merges = MergeRules(vocabulary.rules)
        self._splitter = pre_tokenizers.ByteLevel(add_prefix_space=False)
        longest_first = sorted(vocabulary.added, key=len, reverse=True)
        self._added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

    def encode_chunks(self, chunks: pa.StringArray) -> pa.BinaryArray:
        """Encode each chunk as packed token ids."""
        data, offsets = flatten(chunks)
        symbols = self._vocabulary.byte_ids[data]
        split_offsets = []
        compound_indices = np.flatnonzero(~is_plain_word(chunks))
        for start, chunk in zip(
            offsets[compound_indices].tolist(),
            chunks.take(compound_indices).to_pylist(),
        ):
            for n_bytes, added_id in self._pieces(chunk):
                if added_id is not None:
                    symbols[start : start + n_bytes] = [
                        added_id,
                        *[NO_SYMBOL] * (n_bytes - 1),
                    ]
                start += n_bytes
                split_offsets.append(start)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = is_boundary[split_offsets] = True
        pretoken_offsets = np.flatnonzero(is_boundary)
        ids, id_offsets = self._merges.apply(symbols, pretoken_offsets)
        return unflatten(
            ids.astype(ID_TYPE), id_offsets[np.searchsorted(pretoken_offsets, offsets)]
        )

    def decode(self, packed_ids: pa.Array) -> pa.StringArray:
        """Decode each sequence of packed token ids to text."""
        ids, offsets = flatten(packed_ids, ID_TYPE)
        token_bytes = self._vocabulary.spellings
        texts = concat_segments(
            token_bytes.take(np.minimum(ids, len(token_bytes) - 1)), offsets
        )
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )

    def _pieces(self, chunk: str) -> Iterator[tuple[int, int | None]]:
        """Yield each pre-token's byte length and added token id, if any. Merges never cross pre-tokens."""
        for part in self._added.split(chunk):
            if part in self._vocabulary.added:
                yield len(part.encode()), self._vocabulary.added[part]
            else:
                yield from (
                    (len(pretoken), None)
                    for pretoken, _ in self._splitter.pre_tokenize_str(part)
                )


def encode(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Tokenise each row's full text and return ``doc_id``, ``n_tokens`` and the packed ``ids``.

    No special tokens are inserted and there is no truncation or padding. An added token's string in the text
    encodes to that token, and null text is treated as empty. Rows are encoded independently, so null ids and
    duplicate rows are preserved. Among equal pairs, the leftmost merges first. Other columns are ignored, and
    empty input gives empty output.
    """
    encoded_df = _map_with_codec(
        docs.select(doc_id(), "text"), _encode_batches, "ids BINARY", tokenizer_path
    )
    return encoded_df.select("doc_id", _token_count_column(), "ids")


def decode(encoded_df: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Decode each row's packed ``ids``, including added tokens, and return ``doc_id`` and ``text``.

    Null decodes to empty text, unknown ids are skipped, and invalid UTF-8 becomes the replacement character.
    """

    def decode_batches(
        codec: Codec, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "ids", PORTION_BYTES):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": codec.decode(batch["ids"])}
            )

    return _map_with_codec(
        encoded_df.select(doc_id(), "ids"),
        decode_batches,
        "text STRING",
        tokenizer_path,
    )


def encode_and_decode(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Return the columns of :func:`encode` plus the round-tripped text as ``decoded``, in a single pass."""

    def round_trip(
        codec: Codec, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in _encode_batches(codec, batches):
            yield batch.append_column("decoded", codec.decode(batch["ids"]))

    result_df = _map_with_codec(
        docs.select(doc_id(), "text"),
        round_trip,
        "ids BINARY, decoded STRING",
        tokenizer_path,
    )
    return result_df.select("doc_id", _token_count_column(), "ids", "decoded")


def _token_count_column() -> Column:
    return expr(f"length(ids) div {ID_TYPE.itemsize}").alias("n_tokens")


def _encode_batches(
    codec: Codec, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = ChunkEncoder(codec.encode_chunks)
    for batch in split_batches_by_bytes(batches, "text", PORTION_BYTES):
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "ids": encoder.encode(batch["text"])}
        )


def _map_with_codec(
    df: DataFrame, func: Callable, columns_ddl: str, tokenizer_path: str | None
) -> DataFrame:
    broadcast = ModelBroadcast(df.sparkSession, Vocabulary.load(tokenizer_path))
    return df.mapInArrow(
        lambda batches: func(Codec(broadcast.load()), batches),
        f"doc_id BIGINT, {columns_ddl}",
    )
