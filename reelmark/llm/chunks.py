"""Tokenisation with a per-task cache of distinct words.

A byte-level tokenizer splits text into pre-tokens with a regex and never merges across their boundaries.
Some boundaries can be detected from the neighbouring bytes alone. Texts are split there into chunks,
mostly single words, and only uncached chunks are tokenised. The ids match those of the whole text.
"""

import json
import os
import re
import string
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelmark.llm.arrays import flatten, concat_segments, unflatten

# Token ids are packed into binary values as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# The batch size for tokenisation, and the size above which the chunk cache is cleared.
PORTION_BYTES = 4 << 20
REMEMBERED_BYTES = 24 << 20

# The vocabulary's byte-to-character mapping: printable bytes map to themselves, the rest to code points from 256 up.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_CHARACTERS = "".join(
    chr(256 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)

_WHITE_SPACE = string.whitespace.encode()

# In UTF-8, every non-ASCII whitespace character has one of these as its second-to-last byte.
_MAYBE_WHITE_SPACE = b"\x80\x81\x9a\xc2"

# A pre-token always starts at whitespace after non-whitespace, and at this punctuation after a letter.
# Punctuation that is common inside added tokens is excluded.
_MARKS = string.punctuation.encode().translate(None, b"<>[]|_-/")


def read_tokenizer(path: str | None = None) -> str:
    """Read the JSON of a byte-level BPE tokenizer, by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``.

    Other tokenizer types raise ``ValueError``, because chunking the text would change their token ids.
    """
    text = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        encoding="utf-8"
    )
    config = json.loads(text)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_supported = (
        (model["type"], pre_tokenizer.get("type"), pre_tokenizer.get("use_regex", True))
        == ("BPE", "ByteLevel", True)
        and not (config["normalizer"] or pre_tokenizer["add_prefix_space"])
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ),
            )
        )
        and not any(_is_unsafe_for_chunking(token) for token in config["added_tokens"])
    )
    if not is_supported:
        raise ValueError(
            "only byte-level BPE without normalising, prefix space, affixes or dropout is supported"
        )
    return text


def _is_unsafe_for_chunking(token: dict) -> bool:
    has_boundary = re.search(
        rb"\s|[A-Za-z][%s]" % re.escape(_MARKS), token["content"].encode()
    )
    can_occur_in_word = is_plain_word(pa.array([token["content"]]))[0]
    return bool(
        has_boundary
        or can_occur_in_word
        or token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
    )


def is_plain_word(chunks: pa.StringArray) -> np.ndarray:
    """Return a mask of chunks that are Latin letters with an optional leading space, and so need no splitting."""
    return pc.match_substring_regex(chunks, r"^ ?[A-Za-zÀ-ÖØ-öø-ſ]+$").to_numpy(
        zero_copy_only=False
    )


class ChunkEncoder:
    """Caching text encoder built on ``encode_chunks``, which maps an array of strings to packed token ids."""

    def __init__(
        self, encode_chunks: Callable[[pa.StringArray], pa.BinaryArray]
    ) -> None:
        self._encode_chunks = encode_chunks
        self._chunks = self._ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        """Encode each text as packed token ids. Null text gives an empty sequence."""
        if self._chunks.nbytes + self._ids.nbytes > REMEMBERED_BYTES:
            self._chunks = self._ids = pa.array([], pa.binary())
        data, offsets = flatten(texts)
        split_offsets = _find_safe_split_offsets(data, offsets)
        n_cached = len(self._chunks)
        # Dictionary encoding orders values by first appearance, so cached chunks keep their indices.
        dict_array = pa.concat_arrays(
            [self._chunks, unflatten(data, split_offsets)]
        ).dictionary_encode()
        self._chunks = dict_array.dictionary
        self._ids = pa.concat_arrays(
            [self._ids, self._encode_chunks(self._chunks[n_cached:].cast(pa.string()))]
        )
        return concat_segments(
            self._ids.take(dict_array.indices[n_cached:]),
            np.searchsorted(split_offsets, offsets),
        )


def _find_safe_split_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the text ``offsets`` plus the offsets within texts that are guaranteed pre-token boundaries."""
    raw = data.tobytes()

    def byte_mask(byte_values: bytes) -> np.ndarray:
        return np.frombuffer(
            raw.translate(bytes(byte in byte_values for byte in range(256))), bool
        )

    is_boundary = np.zeros(len(data) + 1, bool)
    is_space = byte_mask(_WHITE_SPACE)
    is_boundary[2:-1] = (
        is_space[2:] & ~is_space[1:-1] & ~byte_mask(_MAYBE_WHITE_SPACE)[:-2]
    )
    is_boundary[1:-1] |= (
        byte_mask(string.ascii_letters.encode())[:-1] & byte_mask(_MARKS)[1:]
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
