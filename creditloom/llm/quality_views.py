"""Feature extraction and logistic regression for the quality classifier's two views.

The content view uses a text's vocabulary and writing style. The page view uses only page-level
features: metadata columns, size and layout.
"""

import string
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

from creditloom.llm.batches import (
    list_array_to_matrix,
    to_binary_array,
    from_binary_array,
    matrix_to_list_array,
)
from creditloom.llm.words import (
    GOLDEN_GAMMA,
    TextBytes,
    byte_class,
    mix64,
    offsets_to_segment_ids,
)

DESCRIPTION_SCHEMA = (
    "struct<terms: binary, family: bigint, style: array<float>, layout: array<float>>"
)

# Words are hashed to term IDs, which are packed into three bytes each.
TERM_BITS = 20
TAG_BUCKETS = 64

# ASCII character classes. Two more follow: symbols (all other ASCII bytes) and non-ASCII bytes.
_CHAR_CLASSES = (
    string.ascii_uppercase,
    string.ascii_lowercase,
    string.digits,
    ".",
    ",",
    " \t\r",
    "\n",
)
_CHAR_CLASS_BY_BYTE = np.select(
    [*(byte_class(chars.encode()) for chars in _CHAR_CLASSES), np.arange(256) < 128],
    range(len(_CHAR_CLASSES) + 1),
    len(_CHAR_CLASSES) + 1,
)
_IS_WORD_BYTE = byte_class(
    (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))
)
_FAMILY_PAIRS = 4
_NUM_WORST_TERMS = 3
_SHRINKAGE = 3.0


def describe(texts: pa.Array) -> pa.Array:
    """Extract each text's features as a ``DESCRIPTION_SCHEMA`` struct.

    ``family`` is a fingerprint of the few smallest word bigram hashes (bottom-k MinHash). Exact
    duplicates and most near-duplicates share it, while unrelated texts rarely collide.
    """
    text_bytes = TextBytes.of(texts)
    num_rows = len(texts)
    num_classes = len(_CHAR_CLASSES) + 2
    cells = offsets_to_segment_ids(
        text_bytes.bounds
    ) * num_classes + _CHAR_CLASS_BY_BYTE.take(text_bytes.data)
    class_counts = (
        np.bincount(cells, minlength=num_rows * num_classes)
        .reshape(num_rows, num_classes)
        .T
    )
    upper, lower, digits, periods, commas, spaces, lines, symbols, non_ascii = (
        class_counts
    )
    num_bytes = np.diff(text_bytes.bounds)

    hashes, word_offsets = text_bytes.words(_IS_WORD_BYTE)
    row_ids = offsets_to_segment_ids(word_offsets)
    num_words = np.maximum(np.diff(word_offsets), 1)
    terms, term_offsets = _distinct_hash_prefixes(row_ids, hashes, TERM_BITS, num_rows)
    is_bigram = row_ids[1:] == row_ids[:-1]
    bigrams = mix64(hashes[:-1] * GOLDEN_GAMMA + hashes[1:])[is_bigram]
    bigrams, bigram_offsets = _distinct_hash_prefixes(
        row_ids[1:][is_bigram], bigrams, 32, num_rows
    )
    adjacent_repeats = np.bincount(
        row_ids[1:][is_bigram & (hashes[1:] == hashes[:-1])], minlength=num_rows
    )

    ratios = [
        upper / np.maximum(upper + lower, 1),
        digits / num_bytes,
        symbols / num_bytes,
    ]
    ratios += [
        n / num_words
        for n in (
            periods,
            commas,
            adjacent_repeats,
            num_words - 1 - np.diff(bigram_offsets),
        )
    ]
    ratios = np.minimum([*ratios, symbols / num_words], 1)
    layout = [
        np.log(num_bytes),
        np.log(lines),
        np.log(num_bytes / (spaces + lines)),
        non_ascii / num_bytes,
    ]
    bigram_row_ids = offsets_to_segment_ids(bigram_offsets)
    is_bottom_k = (
        np.arange(len(bigrams)) - bigram_offsets[bigram_row_ids] < _FAMILY_PAIRS
    )
    family = np.zeros(num_rows, np.uint64)
    is_single_word = np.diff(word_offsets) == 1
    family[is_single_word] = hashes[word_offsets[:-1][is_single_word]]
    np.add.at(
        family, bigram_row_ids[is_bottom_k], mix64(bigrams[is_bottom_k] + GOLDEN_GAMMA)
    )
    packed_terms = terms.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3]
    fields = {
        "terms": to_binary_array(packed_terms, 3 * term_offsets),
        "family": family.view(np.int64),
        "style": matrix_to_list_array(
            np.vstack([ratios, np.sqrt(ratios)]).T.astype(np.float32)
        ),
        "layout": matrix_to_list_array(
            np.vstack([layout, np.square(layout)]).T.astype(np.float32)
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def unpack_terms(packed_terms: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened term IDs and the row index of each term."""
    data, offsets = from_binary_array(packed_terms)
    low, middle, high = data.reshape(-1, 3).T.astype(np.int32)
    return low | middle << 8 | high << 16, offsets_to_segment_ids(offsets // 3)


def content_features(
    lexicon: np.ndarray,
    packed_terms: pa.Array,
    style: pa.Array,
    term_labels: pa.Array | None = None,
) -> np.ndarray:
    """Build each text's content features: style, mean term log-odds and worst-term scores.

    ``lexicon`` holds each term's document frequency in the bad and good classes, with class totals
    in the last column. If ``term_labels`` shows that a text was counted under label 0 or 1, its
    contribution is subtracted (leave-one-out) so that training rows resemble unseen ones. The
    worst-term scores let a few toxic words determine the result for a long, well-written text.
    """
    terms, row_ids = unpack_terms(packed_terms)
    num_rows = len(packed_terms)
    labels = (
        np.full(num_rows, -1)
        if term_labels is None
        else term_labels.fill_null(-1).to_numpy()
    )
    num_bad, num_good = (
        lexicon[label, terms] - (labels == label)[row_ids] for label in (0, 1)
    )
    bad_prior = (lexicon[0, -1] + 1) / (lexicon[:, -1].sum() + 2)
    log_odds = np.log(
        (num_good / (1 - bad_prior) + _SHRINKAGE**2)
        / (num_bad / bad_prior + _SHRINKAGE**2)
    )
    mean_log_odds = np.bincount(row_ids, log_odds, num_rows) / (
        np.bincount(row_ids, minlength=num_rows) + 1
    )

    # Wilson score lower bound on the fraction of bad documents among those containing the term.
    margin = _SHRINKAGE * np.sqrt(
        num_bad * num_good / np.maximum(num_bad + num_good, 1) + _SHRINKAGE**2 / 4
    )
    lower_bound = (num_bad + _SHRINKAGE**2 / 2 - margin) / (
        num_bad + num_good + _SHRINKAGE**2
    )
    bad_indices = np.flatnonzero(lower_bound > bad_prior)
    bad_indices = bad_indices[
        np.lexsort((-lower_bound[bad_indices], row_ids[bad_indices]))
    ]
    rank = np.arange(len(bad_indices)) - np.searchsorted(
        row_ids[bad_indices], row_ids[bad_indices]
    )
    bad_indices = bad_indices[rank < _NUM_WORST_TERMS]
    rank = rank[rank < _NUM_WORST_TERMS]
    worst_scores = np.zeros((num_rows, _NUM_WORST_TERMS))
    worst_scores[row_ids[bad_indices], rank] = (
        lower_bound[bad_indices] - bad_prior
    ) / (1 - bad_prior)
    return np.column_stack(
        [
            list_array_to_matrix(style),
            mean_log_odds,
            worst_scores,
            np.square(worst_scores),
        ]
    )


def page_features(layout: pa.Array, tags: pa.Array) -> np.ndarray:
    """Build each page's features: layout and a multi-hot encoding of its hashed metadata."""
    indicators = np.zeros((len(tags), TAG_BUCKETS))
    np.put_along_axis(indicators, list_array_to_matrix(tags), 1, axis=1)
    return np.column_stack([list_array_to_matrix(layout), indicators])


@dataclass(frozen=True)
class Logistic:
    """Logistic regression model that clips features to [``lowest``, ``highest``]."""

    weights: np.ndarray
    intercept: float
    lowest: np.ndarray | float = -np.inf
    highest: np.ndarray | float = np.inf

    @classmethod
    def fit(
        cls, features: np.ndarray, targets: np.ndarray, penalty: float
    ) -> "Logistic":
        """Fit using Newton's method on standardised features, with an L2 ``penalty``."""
        mean = features.mean(axis=0)
        scale = features.std(axis=0) + 0.01
        inputs = np.column_stack([(features - mean) / scale, np.ones(len(targets))])
        ridge = np.append(np.full(len(mean), penalty), 1e-6)

        def loss(beta: np.ndarray) -> float:
            logits = inputs @ beta
            return (
                np.logaddexp(0, logits) - targets * logits
            ).sum() + ridge @ beta**2 / 2

        beta = np.zeros(len(ridge))
        for _ in range(100):
            p = probability(inputs @ beta)
            hessian = (inputs.T * (p * (1 - p))) @ inputs + np.diag(ridge)
            step = np.linalg.solve(hessian, inputs.T @ (targets - p) - ridge * beta)
            while loss(beta + step) > loss(beta):
                step /= 2
            beta += step
            if np.abs(step).max() < 1e-7:
                break
        intercept = beta[-1] - beta[:-1] @ (mean / scale)
        return cls(
            beta[:-1] / scale, intercept, features.min(axis=0), features.max(axis=0)
        )

    @classmethod
    def calibrate(cls, log_odds: np.ndarray, labels: np.ndarray) -> "Logistic":
        """Fit Platt scaling on log-odds columns. Smoothing limits confidence on small samples."""
        num_good = np.count_nonzero(labels == 1)
        num_bad = np.count_nonzero(labels == 0)
        targets = np.where(
            labels == 1, (num_good + 1) / (num_good + 2), 1 / (num_bad + 2)
        )
        return cls.fit(log_odds, targets, penalty=0.01)

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds for each row of ``features``."""
        return features.clip(self.lowest, self.highest) @ self.weights + self.intercept

    def calibrated(self, features: np.ndarray, labels: np.ndarray) -> "Logistic":
        """Return a copy of this model with its probabilities calibrated on holdout data."""
        calibrator = self.calibrate(self.log_odds(features)[:, None], labels)
        slope = calibrator.weights[0]
        intercept = slope * self.intercept + calibrator.intercept
        return replace(self, weights=slope * self.weights, intercept=intercept)


def probability(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities using a numerically stable sigmoid."""
    return np.exp(-np.logaddexp(0, -log_odds))


def _distinct_hash_prefixes(
    row_ids: np.ndarray, hashes: np.ndarray, bits: int, num_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's sorted, distinct ``bits``-bit hash prefixes, and the row offsets."""
    keys = np.sort(row_ids.astype(np.uint64) << bits | hashes >> (64 - bits))
    keys = np.append(keys[:1], keys[1:][keys[1:] != keys[:-1]])
    offsets = np.searchsorted(keys, np.arange(num_rows + 1, dtype=np.uint64) << bits)
    return keys & ((1 << bits) - 1), offsets
