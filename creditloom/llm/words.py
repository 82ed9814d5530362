"""Tokenise a batch of texts into 64-bit word hashes, using NumPy on the raw UTF-8 bytes."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def byte_class(members: bytes) -> np.ndarray:
    """Return a boolean lookup table marking the byte values in ``members``."""
    return np.isin(np.arange(256), list(members))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element in the segments delimited by ``offsets``."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


@dataclass(frozen=True)
class TextBytes:
    """A buffer of concatenated, newline-terminated texts. Null texts are treated as empty."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "TextBytes":
        encoded = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
        data = np.frombuffer(b"\n".join([*encoded, b""]), np.uint8)
        return cls(data, counts_to_offsets([len(text) + 1 for text in encoded]))

    def words(self, is_letter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a hash per run of letters (A-Z lower-cased) and each text's offsets into them.

        Words are read eight bytes at a time, so the work per byte is two table lookups.
        """
        boundaries = np.flatnonzero(np.diff(is_letter.take(self.data), prepend=False))
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2]
        padded = np.concatenate([_LOWER_CASE.take(self.data), np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        chunk_offsets = counts_to_offsets((lengths + 7) // 8)
        word_ids = offsets_to_segment_ids(chunk_offsets)
        byte_offsets = (np.arange(len(word_ids)) - chunk_offsets[word_ids]) * 8
        remaining = lengths[word_ids] - byte_offsets
        chunks = (
            uint64_view[starts[word_ids] + byte_offsets]
            & _PREFIX_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes = np.add.reduceat(
            mix64(mix64(chunks) + remaining.astype(np.uint64) * GOLDEN_GAMMA),
            chunk_offsets[:-1],
        )
        return hashes, np.searchsorted(starts, self.bounds)
