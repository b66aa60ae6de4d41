"""Static range asymmetric numeral system (rANS) coder (Duda, 2013) with interleaved lanes (Giesen, 2014).

Symbol ``i`` of a block belongs to lane ``i mod n_lanes``. Each lane has a 64-bit state, and all lanes
share one stream of 32-bit words, so each step is vectorized across lanes. Decoding a block requires only
the frequency table. Blocks are split into segments, each independently decodable from its checkpoint.

Block layout (little-endian):

    u32  n_symbols, n_lanes, n_segments
    u32  per segment: offset of its first word in the stream
    u32  per segment: CRC-32 of its symbols as 32-bit integers
    u64  per segment and lane: initial decoder state
    u32  word stream
"""

import math
import zlib

import numpy as np

from reelmark.llm.arrays import lengths_to_offsets

PROBABILITY_BITS = 22

# Each lane stores an 8-byte checkpoint per this many symbols, about 1.5% of their encoded size.
STEPS_PER_SEGMENT = 512
SEGMENTS_PER_BLOCK = 4

_WORD_BITS = 32
_STATE_LOWER_BOUND = 1 << _WORD_BITS


class CorruptBlock(ValueError):
    """Raised when a block is malformed or fails checksum validation."""


def quantize_frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale counts to nonzero integer frequencies that sum to ``2 ** PROBABILITY_BITS``."""
    free_slots = (1 << PROBABILITY_BITS) - len(counts)
    if free_slots < len(counts):
        raise ValueError(
            f"{len(counts)} symbols are too many for {PROBABILITY_BITS}-bit probabilities"
        )
    frequencies = 1 + (counts / max(1, counts.sum()) * free_slots).astype(np.int64)
    frequencies[frequencies.argmax()] += (1 << PROBABILITY_BITS) - frequencies.sum()
    return frequencies


class RansCoder:
    """Block encoder and decoder using a frequency table from :func:`quantize_frequencies`."""

    def __init__(self, frequencies: np.ndarray) -> None:
        self._frequencies = frequencies.astype(np.uint64)
        self._starts = lengths_to_offsets(frequencies).astype(np.uint64)
        symbols = np.arange(
            len(frequencies), dtype=np.min_scalar_type(len(frequencies))
        )
        self._symbol_at = np.repeat(symbols, frequencies)

    def encode(self, symbols: np.ndarray) -> bytes:
        """Encode symbols as one block. rANS is last-in, first-out, so they are processed in reverse."""
        n_segments = min(
            SEGMENTS_PER_BLOCK, max(1, math.ceil(len(symbols) / STEPS_PER_SEGMENT))
        )
        n_lanes = max(1, math.ceil(len(symbols) / (n_segments * STEPS_PER_SEGMENT)))
        padding = np.full(
            -len(symbols) % (n_segments * n_lanes), self._frequencies.argmax()
        )
        segments = np.concatenate([symbols, padding]).reshape(n_segments, -1, n_lanes)

        states = np.full(n_lanes, _STATE_LOWER_BOUND, np.uint64)
        emitted_words = []
        checkpoints = np.empty((n_segments, n_lanes), "<u8")
        n_words = np.zeros(n_segments, np.int64)
        for segment_idx in reversed(range(n_segments)):
            for step_symbols in segments[segment_idx, ::-1]:
                frequencies = self._frequencies.take(step_symbols)
                renorm_lanes = np.flatnonzero(
                    states >> (64 - PROBABILITY_BITS) >= frequencies
                )
                emitted_words.append(states[renorm_lanes].astype("<u4"))
                n_words[segment_idx] += len(renorm_lanes)
                states[renorm_lanes] >>= _WORD_BITS
                quotients, remainders = np.divmod(states, frequencies)
                states = (
                    (quotients << PROBABILITY_BITS)
                    + remainders
                    + self._starts.take(step_symbols)
                )
            checkpoints[segment_idx] = states
        header = [
            len(symbols),
            n_lanes,
            n_segments,
            *lengths_to_offsets(n_words)[:-1],
            *map(_checksum, segments),
        ]
        return b"".join(
            [np.array(header, "<u4"), checkpoints, *reversed(emitted_words)]
        )

    def decode(
        self, block: bytes, start: int = 0, stop: int | None = None
    ) -> np.ndarray:
        """Return the symbols in ``[start, stop)``, decoding and verifying only the segments that contain them."""
        try:
            n_symbols, n_lanes, n_segments = np.frombuffer(block, "<u4", 3).tolist()
            cursors, checksums = np.frombuffer(
                block, "<u4", 2 * n_segments, 12
            ).reshape(2, -1)
            checkpoints = np.frombuffer(
                block, "<u8", n_segments * n_lanes, 12 + 8 * n_segments
            )
            stream = np.frombuffer(
                block, "<u4", offset=12 + 8 * n_segments + checkpoints.nbytes
            )
            start, stop, _ = slice(start, stop).indices(n_symbols)
            if start >= stop:
                return np.empty(0, "<u4")
            n_steps = math.ceil(n_symbols / len(checkpoints))
            if n_steps > STEPS_PER_SEGMENT:
                raise ValueError("too few lanes")
            first_segment, offset = divmod(start, n_steps * n_lanes)
            selected = slice(first_segment, math.ceil(stop / (n_steps * n_lanes)))
            segments = self._decode_segments(
                checkpoints.reshape(-1, n_lanes)[selected],
                cursors[selected],
                stream,
                n_steps,
            )
        except (ValueError, IndexError, ZeroDivisionError) as error:
            raise CorruptBlock(
                "a block is cut short or its header is damaged"
            ) from error
        if list(map(_checksum, segments)) != checksums[selected].tolist():
            raise CorruptBlock("a segment does not match its checksum")
        return segments.ravel()[offset : offset + stop - start]

    def _decode_segments(
        self,
        checkpoints: np.ndarray,
        cursors: np.ndarray,
        stream: np.ndarray,
        n_steps: int,
    ) -> np.ndarray:
        n_segments, n_lanes = checkpoints.shape
        states = checkpoints.flatten()
        cursors = cursors.astype(np.int64)
        segments = np.empty((n_segments, n_steps, n_lanes), "<u4")
        lane_bounds = np.arange(n_segments + 1) * n_lanes
        for step in range(n_steps):
            slots = states & ((1 << PROBABILITY_BITS) - 1)
            symbols = self._symbol_at.take(slots.view(np.int64)).astype(np.intp)
            segments[:, step] = symbols.reshape(n_segments, n_lanes)
            states = (
                self._frequencies.take(symbols) * (states >> PROBABILITY_BITS)
                + slots
                - self._starts.take(symbols)
            )
            renorm_lanes = np.flatnonzero(states < _STATE_LOWER_BOUND)
            bounds = renorm_lanes.searchsorted(lane_bounds)
            n_read = bounds[1:] - bounds[:-1]
            words = stream[
                (cursors - bounds[:-1]).repeat(n_read) + np.arange(len(renorm_lanes))
            ]
            states[renorm_lanes] = states[renorm_lanes] << _WORD_BITS | words
            cursors += n_read
        return segments


def _checksum(symbols: np.ndarray) -> int:
    return zlib.crc32(np.ascontiguousarray(symbols, "<u4"))
