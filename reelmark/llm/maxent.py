"""A hashed maximum-entropy model of symbol sequences, with a class-factored softmax (Goodman, 2001).

Symbol ``s`` is member ``s mod WIDTH`` of class ``s div WIDTH``, and its probability is
P(class) * P(member | class). Each feature combines a few preceding symbols and hashes to one row of
class weights, followed by one row of member weights per class (Mikolov et al., 2011), so a token
accesses only two short rows per feature.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from reelmark.functions.hashing import splitmix64_hash
from reelmark.llm.arrays import expand_segment_indices

WIDTH = 32
N_SYMBOLS = WIDTH * WIDTH
N_ROWS = 1 << 17

# Context lags for each feature: a bigram, a trigram and two skip-grams.
FEATURES = ((1,), (1, 2), (2,), (3,))

_CONTEXT_LENGTH = max(map(max, FEATURES))

# Padding symbol for positions before the start of a text.
_START_SYMBOL = N_SYMBOLS

# Sized so that a batch's unnormalized probabilities fit in the CPU cache.
_TOKEN_BATCH_SIZE = 2_048

# Pseudocount added to the observed and expected counts to keep the weights of rare features small.
_PRIOR_COUNT = 4.0

# Weights are clipped to this magnitude to prevent float32 overflow.
_MAX_WEIGHT = 8.0

_CUMSUM_MATRIX = np.triu(np.ones((WIDTH, WIDTH), np.float32))
_ONES = np.ones(WIDTH, np.float32)


class _SoftmaxFactor(NamedTuple):
    """One softmax factor for a token batch: feature rows, unnormalized probabilities and observed labels."""

    tokens: slice
    factor: int
    rows: np.ndarray
    odds: np.ndarray
    chosen: np.ndarray


class MaxEnt(NamedTuple):
    """A model with hashed ``weights`` and fixed ``biases`` (row 0 for classes, then one member row per class)."""

    weights: np.ndarray
    biases: np.ndarray

    @classmethod
    def untrained(cls, frequencies: np.ndarray) -> "MaxEnt":
        """Create a unigram model with probabilities proportional to ``frequencies``, which must be positive."""
        by_class = frequencies.reshape(WIDTH, WIDTH)
        priors = np.vstack([by_class.sum(axis=1), by_class])
        return cls(
            np.zeros((N_ROWS, WIDTH), np.float32),
            np.log(priors / priors.sum(axis=1)[:, None]).astype(np.float32),
        )

    def log10_probabilities(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return each symbol's log10 probability given its preceding context; ``offsets`` delimits the texts."""
        log_probs = np.zeros(len(symbols))
        for batch, _, _, scores, labels in self._choices(symbols, offsets):
            log_probs[batch] += np.log10(
                scores[np.arange(len(scores)), labels] / (scores @ _ONES)
            )
        return log_probs

    def add_gradient(
        self,
        counts: np.ndarray,
        symbols: np.ndarray,
        offsets: np.ndarray,
        seeds: np.ndarray,
    ) -> None:
        """Accumulate per-weight observed counts in ``counts[0]`` and expected counts in ``counts[1]``.

        Their difference is the log-likelihood gradient. Expected counts use one sample from the model per
        token, which is unbiased and keeps the update as sparse as the data. The randomness comes only from
        each text's seed, so task retries produce the same samples.
        """
        text_indices, positions = expand_segment_indices(np.diff(offsets))
        uniforms = (
            splitmix64_hash(seeds[text_indices] + positions).view(np.uint32) >> 8
        ).astype(np.float32).reshape(-1, 2) / (1 << 24)
        one = counts.dtype.type(1)
        for batch, factor, rows, scores, labels in self._choices(symbols, offsets):
            cumulative = _CUMSUM_MATRIX.T @ scores.T
            samples = (cumulative[:-1] < cumulative[-1] * uniforms[batch, factor]).sum(
                axis=0, dtype=np.uint8
            )
            rows = rows * WIDTH
            np.add.at(counts[0], (rows + labels).ravel(), one)
            np.add.at(counts[1], (rows + samples).ravel(), one)

    def moved(self, step: np.ndarray) -> "MaxEnt":
        """Return a new model with ``step`` added to the weights and the result clipped."""
        return self._replace(
            weights=np.clip(
                self.weights + step.reshape(-1, WIDTH), -_MAX_WEIGHT, _MAX_WEIGHT
            )
        )

    def _choices(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> Iterator[_SoftmaxFactor]:
        positions = expand_segment_indices(np.diff(offsets))[1]
        padded = np.concatenate([np.full(_CONTEXT_LENGTH, _START_SYMBOL), symbols])
        for start in range(0, len(symbols), _TOKEN_BATCH_SIZE):
            batch = slice(start, min(start + _TOKEN_BATCH_SIZE, len(symbols)))
            lagged = [
                np.where(
                    positions[batch] < lag,
                    _START_SYMBOL,
                    padded[_CONTEXT_LENGTH - lag :][batch],
                )
                for lag in range(_CONTEXT_LENGTH + 1)
            ]
            contexts = [
                feature_index
                + len(FEATURES)
                * sum(
                    lagged[lag] * (_START_SYMBOL + 1) ** digit
                    for digit, lag in enumerate(feature)
                )
                for feature_index, feature in enumerate(FEATURES)
            ]
            base_rows = splitmix64_hash(np.stack(contexts)).view(np.int64)
            classes, members = np.divmod(lagged[0], WIDTH)
            for factor, (row_offsets, labels) in enumerate(
                [(np.zeros_like(classes), classes), (classes + 1, members)]
            ):
                rows = (base_rows + row_offsets) & (N_ROWS - 1)
                logits = self.biases.take(row_offsets, axis=0)
                for feature_rows in rows:
                    logits += self.weights.take(feature_rows, axis=0)
                yield _SoftmaxFactor(
                    batch, factor, rows, np.exp(logits, out=logits), labels
                )


def compute_preconditioned_gradient(
    observed: np.ndarray, expected: np.ndarray
) -> np.ndarray:
    """Return the gradient divided by a per-weight curvature estimate."""
    return ((observed - expected) / ((observed + expected) / 2 + _PRIOR_COUNT)).astype(
        np.float32
    )
