"""Split batches of texts into words on ASCII whitespace."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelmark.functions.hashing import splitmix64_hash
from reelmark.llm.arrays import lengths_to_offsets, expand_segment_indices, flatten

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SPACE = ord(" ")
_PREFIX_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


class WordSpans:
    """Byte spans of the words in ``data``, a buffer of concatenated texts, each followed by a space.

    Text ``i`` starts at byte ``offsets[i]`` and contains the words ``bounds[i]:bounds[i + 1]``.
    Null texts have no words.
    """

    def __init__(self, texts: pa.Array) -> None:
        space_terminated = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b" "
        )
        self.data, self.offsets = flatten(space_terminated)
        self.in_word = (self.data != _SPACE) & ((self.data < 0x09) | (self.data > 0x0D))
        self.starts, self.ends = (
            np.flatnonzero(np.diff(self.in_word, prepend=False)).reshape(-1, 2).T.copy()
        )
        self.lengths = self.ends - self.starts
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.per_text = np.diff(self.bounds)

    def single_spaced(self) -> tuple[bytes, np.ndarray]:
        """Return a buffer of all words, each followed by one space, and the word offsets into it."""
        data = self.data.copy()
        keep_mask = self.in_word.copy()
        data[self.ends], keep_mask[self.ends] = _SPACE, True
        return data[keep_mask].tobytes(), lengths_to_offsets(self.lengths + 1)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, processed in 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        u64_view = np.ndarray(len(self.data), "<u8", padded, strides=1)
        hashes = splitmix64_hash(
            u64_view[self.starts] & _PREFIX_MASKS[np.minimum(self.lengths, 8)]
        )
        long_words = np.flatnonzero(self.lengths > 8)
        word_idx, chunk_idx = expand_segment_indices(
            (self.lengths[long_words] - 1) // 8
        )
        word_idx = long_words[word_idx]
        offset = 8 * (chunk_idx + 1)
        chunks = (
            u64_view[self.starts[word_idx] + offset]
            & _PREFIX_MASKS[np.minimum(self.lengths[word_idx] - offset, 8)]
        )
        np.add.at(hashes, word_idx, splitmix64_hash(chunks + splitmix64_hash(offset)))
        return hashes + self.lengths.astype(np.uint64)
