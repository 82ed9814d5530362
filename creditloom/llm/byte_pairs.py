"""A byte-level BPE vocabulary with vectorised encoding and decoding of Arrow arrays."""

import base64
from collections.abc import Mapping
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from creditloom.llm.batches import to_binary_array, from_binary_array, to_list_array
from creditloom.llm.words import counts_to_offsets, offsets_to_segment_ids

# The pre-tokeniser of the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_NO_TOKEN = np.iinfo(np.int32).max


class Vocabulary:
    """A BPE vocabulary in which a token's rank is both its id and its merge order.

    ``pattern`` splits a text into pieces and must cover all of it. Tokens never span two pieces.
    """

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.pattern = regex.compile(pattern)
        by_id = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(by_id.get, range(max(by_id) + 1)), pa.large_binary()
        )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        self._pairs, self._merged = np.array(
            [*merges, (_NO_TOKEN << 32, _NO_TOKEN)]
        ).T.copy()

    @classmethod
    def from_rank_file(
        cls, path: str | Path, pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Load a vocabulary from a local file with one Base64 token and its rank per line."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids, running BPE once per distinct piece."""
        pieces = [self.pattern.findall(text) for text in texts.to_pylist()]
        encoded = pa.array(
            list(chain.from_iterable(pieces)), pa.large_string()
        ).dictionary_encode()
        ids = self._merge(encoded.dictionary).take(encoded.indices)
        piece_offsets = counts_to_offsets([len(text_pieces) for text_pieces in pieces])
        return to_list_array(ids.values, ids.offsets.to_numpy()[piece_offsets])

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes. A null list is treated as empty."""
        tokens = self._tokens.take(pc.list_flatten(ids))
        if tokens.null_count:
            raise ValueError("A token id is null or not in the vocabulary")
        data, byte_offsets = from_binary_array(tokens)
        token_offsets = counts_to_offsets(
            pc.list_value_length(ids).fill_null(0).to_numpy()
        )
        return to_binary_array(data, byte_offsets[token_offsets])

    def _merge(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids of each piece by repeatedly merging its lowest-rank pair."""
        data, offsets = from_binary_array(pieces)
        ids, piece_ids = self._byte_ids[data], offsets_to_segment_ids(offsets).astype(
            np.int32
        )
        byte_pos = np.arange(len(data), dtype=np.int32)
        ranks = self._merged_with_next(ids, piece_ids, byte_pos)
        result = np.full(len(data), _NO_TOKEN, np.int32)
        while len(ids):
            starts = np.flatnonzero(np.diff(piece_ids, prepend=-1))
            min_rank = np.repeat(
                np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(ids))
            )
            is_active = min_rank != _NO_TOKEN
            result[byte_pos[~is_active]] = ids[~is_active]
            merge_idx = np.flatnonzero(is_active & (ranks == min_rank))
            # When occurrences of a pair overlap, as in "aaaa", merge only every other one.
            run_starts = np.maximum.accumulate(
                np.where(np.diff(merge_idx, prepend=-2) > 1, merge_idx, 0)
            )
            merge_idx = merge_idx[(merge_idx - run_starts) % 2 == 0]
            ids[merge_idx] = ranks[merge_idx]
            ranks[merge_idx] = ranks[merge_idx - 1] = -1
            is_active[merge_idx + 1] = False
            active_idx = np.flatnonzero(is_active)
            ids, piece_ids, byte_pos, ranks = (
                a[active_idx] for a in (ids, piece_ids, byte_pos, ranks)
            )
            stale_idx = np.flatnonzero(ranks < 0)
            ranks[stale_idx] = self._merged_with_next(ids, piece_ids, stale_idx)
        is_token = result != _NO_TOKEN
        return to_list_array(result[is_token], counts_to_offsets(is_token)[offsets])

    def _merged_with_next(
        self, ids: np.ndarray, piece_ids: np.ndarray, idx: np.ndarray
    ) -> np.ndarray:
        """Look up the merged id of each token at ``idx`` and the next token in the same piece."""
        next_idx = np.minimum(idx + 1, len(ids) - 1)
        pairs = ids[idx].astype(np.int64) << 32 | ids[next_idx]
        pair_idx = np.searchsorted(self._pairs, pairs)
        can_merge = (
            (self._pairs[pair_idx] == pairs)
            & (piece_ids[idx] == piece_ids[next_idx])
            & (next_idx > idx)
        )
        return np.where(can_merge, self._merged[pair_idx], _NO_TOKEN).astype(np.int32)
