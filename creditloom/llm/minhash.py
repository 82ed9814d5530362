"""Shingling, 8-bit MinHash signatures and near-duplicate matching within a bounded set of texts."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa

from creditloom.llm.batches import (
    to_binary_array,
    from_binary_array,
    to_list_array,
    matrix_to_list_array,
)
from creditloom.llm.words import (
    GOLDEN_GAMMA,
    TextBytes,
    counts_to_offsets,
    byte_class,
    mix64,
)

SKETCH_SCHEMA = "struct<n_shingles: bigint, set_hash: bigint, signature: binary>"

_IS_WORD_BYTE = ~byte_class(b" \t\n\v\f\r")
_HASH_BATCH_SIZE = 128 * 1024


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and MinHash signature settings for near-duplicate detection.

    Texts are split on ASCII whitespace, with A-Z lower-cased. A text's shingle set holds its
    distinct n-grams of ``shingle_words`` words as 64-bit hashes; a shorter text is one shingle.
    Two texts are near duplicates if their Jaccard similarity is at least ``min_percent``.

    A signature has ``chunks`` chunks of ``chunk_symbols`` symbols, each 8 bits of a MinHash. If two
    signatures differ in fewer than ``2 * chunks`` symbols, some chunk has at most one mismatch.
    To reduce false positives, chunks are as long as possible while a pair exactly at
    ``min_percent`` exceeds that distance with probability below ``max_miss``.
    """

    shingle_words: int = 5
    min_percent: int = 80
    chunks: int = 32
    max_miss: float = 2e-5

    @property
    def max_distance(self) -> int:
        """The maximum Hamming distance at which two signatures always share an index key."""
        return 2 * self.chunks - 1

    @cached_property
    def chunk_symbols(self) -> int:
        """The number of symbols per chunk (6 with the default settings)."""
        p_diff = (1 - self.min_percent / 100) * 255 / 256
        for length in range(8, 1, -1):
            n = length * self.chunks
            tail = range(self.max_distance + 1, n + 1)
            p_miss = sum(
                math.comb(n, k) * p_diff**k * (1 - p_diff) ** (n - k) for k in tail
            )
            if p_miss < self.max_miss:
                return length
        raise ValueError(
            f"{self.chunks} chunks are too few for {self.min_percent}% similarity"
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted shingle set, which is empty for null or blank texts."""
        words, offsets = TextBytes.of(texts).words(_IS_WORD_BYTE)
        shingles = _hash_shingles(words, self.shingle_words)
        sets = []
        for start, stop in pairwise(offsets.tolist()):
            if stop - start >= self.shingle_words:
                hashes = np.sort(shingles[start : stop - self.shingle_words + 1])
                sets.append(
                    np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])
                )
            else:
                sets.append(_hash_shingles(words[start:stop], max(stop - start, 1)))
        return sets

    def shingle_lists(self, texts: pa.Array) -> pa.Array:
        """Return ``shingle_sets`` as an Arrow list array of signed integers."""
        sets = self.shingle_sets(texts)
        return to_list_array(
            np.concatenate(sets).view(np.int64), counts_to_offsets(list(map(len, sets)))
        )

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Compute one signature row per shingle set. Empty sets get all zeros."""
        sizes = np.array([len(hashes) for hashes in sets])
        starts = counts_to_offsets(sizes)[:-1][sizes > 0]
        shingles = np.concatenate(sets).astype(np.uint32)
        multipliers = _hash_seeds(self.chunks * self.chunk_symbols, np.uint32)[:, None]
        n_batches = min(
            len(multipliers), 1 + len(multipliers) * len(shingles) // _HASH_BATCH_SIZE
        )
        minhashes = [
            np.minimum.reduceat(batch * shingles, starts, axis=1)
            for batch in np.array_split(multipliers, n_batches)
        ]
        symbols = np.zeros((len(sets), len(multipliers)), np.uint8)
        symbols[sizes > 0] = mix64(
            np.concatenate(minhashes).T.astype(np.uint64)
        ).astype(np.uint8)
        return symbols

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return a ``SKETCH_SCHEMA`` struct per text: shingle count, set hash and signature."""
        sets = self.shingle_sets(texts)
        symbols = self.signatures(sets)
        fields = {
            "n_shingles": pa.array(map(len, sets), pa.int64()),
            "set_hash": np.array([hashes.sum() for hashes in sets]).view(np.int64),
            "signature": to_binary_array(
                symbols, np.arange(len(sets) + 1) * symbols.shape[1]
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    def index_keys(self, signatures: pa.Array) -> pa.Array:
        """Build one key per chunk and position, masking that position to allow one mismatch."""
        length = self.chunk_symbols
        padded = np.zeros((len(signatures), self.chunks, 8), np.uint8)
        padded[:, :, :length] = from_binary_array(signatures)[0].reshape(
            -1, self.chunks, length
        )
        masks = ~(np.uint64(255) << np.arange(0, 8 * length, 8, dtype=np.uint64))
        masked = (padded.view("<u8") & masks).reshape(-1, self.chunks * length)
        return matrix_to_list_array(
            (masked ^ _hash_seeds(self.chunks * length, np.uint64)).view(np.int64)
        )

    def spanning_links(
        self, groups: np.ndarray, texts: pa.Array
    ) -> Iterator[tuple[int, int]]:
        """Yield the edges of a spanning forest connecting ``groups`` with near-duplicate texts.

        Every text must contain at least one word. The traversal only compares against unvisited
        texts, so a cluster of near duplicates takes about one comparison per member.
        """
        shingles = self.shingle_sets(texts)
        symbols = self.signatures(shingles)
        sets = _IndexedSets(shingles)
        unvisited = np.argsort(groups, kind="stable")
        while len(unvisited):
            root = groups[unvisited[0]]
            is_reached = groups[unvisited] == root
            frontier = unvisited[is_reached].tolist()
            unvisited = unvisited[~is_reached]
            while frontier and len(unvisited):
                idx = frontier.pop()
                distances = np.count_nonzero(symbols[unvisited] != symbols[idx], axis=1)
                candidates = unvisited[distances <= self.max_distance]
                if matched := set(
                    groups[sets.similar(idx, candidates, self.min_percent)].tolist()
                ):
                    yield from ((group, int(root)) for group in matched)
                    is_reached = np.isin(groups[unvisited], list(matched))
                    frontier += unvisited[is_reached].tolist()
                    unvisited = unvisited[~is_reached]


class _IndexedSets:
    """Non-empty sets with dictionary-encoded elements, so membership tests are array lookups."""

    def __init__(self, sets: list[np.ndarray]):
        self._sizes = np.array([len(hashes) for hashes in sets])
        elements, codes = np.unique(np.concatenate(sets), return_inverse=True)
        self._sets = np.split(codes, np.cumsum(self._sizes[:-1]))
        self._last_holder = np.full(len(elements), -1, np.int32)

    def similar(
        self, query: int, candidates: np.ndarray, min_percent: int
    ) -> np.ndarray:
        """Return the ``candidates`` with at least ``min_percent`` Jaccard similarity to ``query``."""
        if not len(candidates):
            return candidates
        self._last_holder[self._sets[query]] = query
        is_shared = (
            self._last_holder[np.concatenate([self._sets[i] for i in candidates])]
            == query
        )
        intersection = np.add.reduceat(
            is_shared, counts_to_offsets(self._sizes[candidates])[:-1], dtype=np.int64
        )
        union = self._sizes[query] + self._sizes[candidates] - intersection
        return candidates[100 * intersection >= min_percent * union]


def _hash_shingles(words: np.ndarray, length: int) -> np.ndarray:
    """Hash each sliding window of ``length`` consecutive ``words``."""
    count = max(len(words) - length + 1, 0)
    hashes = np.zeros(count, np.uint64)
    for offset in range(length):
        hashes = hashes * GOLDEN_GAMMA + words[offset : offset + count]
    return mix64(hashes)


def _hash_seeds(count: int, dtype: type) -> np.ndarray:
    return (mix64(np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_GAMMA) | 1).astype(
        dtype
    )
