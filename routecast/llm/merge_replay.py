"""Apply a BPE vocabulary's merges to a batch of words, in rank order. This code runs on the executors.

All words are stored in one array as doubly linked lists of tokens, initially one token per byte. An inverted index
maps each merge rank to the positions of the token pairs with that rank. A merge visits only those positions, and
indexes only the new pairs that it creates to their left and right.
"""

import heapq
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from routecast.llm.words import flatten_bytes, concat_ranges, mark_run_starts

_NO_RANK = np.iinfo(np.int32).max


@dataclass(frozen=True)
class Vocabulary:
    """Tokens indexed by rank (also their id), and every token pair whose concatenation is itself a token.

    ``can_be_outranked`` flags the tokens that are part of a pair with a lower merge rank than their own.
    """

    tokens: pa.Array
    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    can_be_outranked: np.ndarray

    @classmethod
    def of(cls, ranks: Mapping[bytes, int]) -> "Vocabulary":
        """Build a vocabulary from a token-to-rank mapping. Each of the 256 bytes must be a token."""
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        pair_keys, pair_ranks = np.array(
            [*merges, (np.iinfo(np.int64).max, _NO_RANK)]
        ).T.copy()
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        tokens = pa.array(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
            pa.large_binary(),
        )
        byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
        pair_token_ids = np.stack(np.divmod(pair_keys[:-1], 1 << 32))
        can_be_outranked = np.isin(
            np.arange(len(tokens)), pair_token_ids[pair_ranks[:-1] < pair_token_ids]
        )
        return cls(
            tokens, byte_ids, pair_keys, pair_ranks.astype(np.int32), can_be_outranked
        )

    def rank_of(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        """Return the merge rank of each pair, or ``_NO_RANK`` (above all ranks) if it cannot be merged."""
        keys = np.asarray(left, np.int64) << 32 | right
        indexes = np.searchsorted(self.pair_keys, keys)
        return np.where(
            self.pair_keys[indexes] == keys, self.pair_ranks[indexes], _NO_RANK
        )


def apply_bpe_merges(words: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Encode each word as token ids by repeatedly merging its lowest-ranked pair, leftmost first.

    A word that is already in the vocabulary is encoded as a single token.
    """
    return _MergeState(words, vocabulary).run()


class _MergeState:
    """Doubly linked token lists for a batch of words. One extra, empty position is the sentinel at word boundaries."""

    def __init__(self, words: pa.Array, vocabulary: Vocabulary):
        data, self.offsets = flatten_bytes(words)
        self.vocabulary = vocabulary
        self.nothing = len(vocabulary.tokens)
        sentinel = len(data)
        self.token = np.append(vocabulary.byte_ids[data], np.int32(self.nothing))
        self.after = np.arange(1, sentinel + 2, dtype=np.int32)
        self.before = np.arange(-1, sentinel, dtype=np.int32)
        self.after[self.offsets[1:] - 1] = self.after[sentinel] = self.before[
            self.offsets[:-1]
        ] = sentinel

        whole_word_ids = pc.index_in(words, vocabulary.tokens).fill_null(-1).to_numpy()
        starts = self.offsets[:-1][whole_word_ids >= 0]
        lengths = np.diff(self.offsets)[whole_word_ids >= 0]
        self.token[concat_ranges(starts, lengths)] = self.nothing
        self.token[starts] = whole_word_ids[whole_word_ids >= 0]

        self.pair_rank = np.full(sentinel + 1, _NO_RANK, np.int32)
        self.positions_by_rank: dict[int, list[np.ndarray]] = {}
        self.ranks_due: list[int] = []

        byte_pair_ranks = vocabulary.rank_of(
            vocabulary.byte_ids[:, None], vocabulary.byte_ids
        )
        pair_starts = np.flatnonzero(self.token[self.after] != self.nothing)
        self._list(
            pair_starts, byte_pair_ranks[data[pair_starts], data[pair_starts + 1]]
        )

    def run(self) -> pa.ListArray:
        while self.ranks_due:
            rank = heapq.heappop(self.ranks_due)
            candidates = np.concatenate(self.positions_by_rank.pop(rank))
            valid_positions = np.sort(candidates[self.pair_rank[candidates] == rank])
            if len(valid_positions):
                self._merge(valid_positions[mark_run_starts(valid_positions)], rank)

        token_positions = np.flatnonzero(self.token != self.nothing)
        return pa.ListArray.from_arrays(
            np.searchsorted(token_positions, self.offsets).astype(np.int32),
            self.token[token_positions],
        )

    def _index(self, positions: np.ndarray) -> None:
        """Index the pairs that start at ``positions``. Stale entries are skipped when their rank is popped."""
        self._list(
            positions,
            self.vocabulary.rank_of(
                self.token[positions], self.token[self.after[positions]]
            ),
        )

    def _list(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        self.pair_rank[positions] = ranks
        entries = np.empty((len(ranks), 2), "<i4")
        entries[:, 0], entries[:, 1] = positions, ranks
        # View each entry as one int64 to sort in place by rank, then position.
        entries.view("<i8").sort(axis=0)
        positions, ranks = entries[: np.count_nonzero(ranks != _NO_RANK)].T
        starts = np.flatnonzero(mark_run_starts(ranks))
        for rank, (start, end) in zip(
            ranks[starts].tolist(), pairwise([*starts.tolist(), len(ranks)])
        ):
            if rank not in self.positions_by_rank:
                heapq.heappush(self.ranks_due, rank)
            self.positions_by_rank.setdefault(rank, []).append(positions[start:end])

    def _merge(self, positions: np.ndarray, rank: int) -> None:
        non_overlapping = self._without_overlaps(positions)
        merge_positions = (
            self._until_outranked(non_overlapping, rank)
            if self.vocabulary.can_be_outranked[rank]
            else non_overlapping
        )
        right_positions = self.after[merge_positions]
        next_positions = self.after[right_positions]
        (
            self.token[merge_positions],
            self.token[right_positions],
            self.pair_rank[right_positions],
        ) = (rank, self.nothing, _NO_RANK)
        self.after[merge_positions], self.before[next_positions] = (
            next_positions,
            merge_positions,
        )

        reindex_positions = (
            positions[self.pair_rank[positions] == rank]
            if len(merge_positions) < len(non_overlapping)
            else merge_positions
        )
        self._index(np.concatenate([self.before[merge_positions], reindex_positions]))

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Resolve overlapping pairs, as in a run of one letter, by keeping every other pair from the left."""
        is_run_start = np.append(True, self.after[positions[:-1]] != positions[1:])
        indexes = np.arange(len(positions))
        return positions[
            (indexes - np.maximum.accumulate(indexes * is_run_start)) % 2 == 0
        ]

    def _until_outranked(self, positions: np.ndarray, rank: int) -> np.ndarray:
        """Keep each word's merges through the first that creates a lower-ranked pair, which must be merged next."""
        prev_positions = self.before[positions]
        next_positions = self.after[self.after[positions]]
        left_tokens = np.where(
            np.append(False, next_positions[:-1] == positions[1:]),
            rank,
            self.token[prev_positions],
        )
        new_pair_ranks = np.minimum(
            self.vocabulary.rank_of(left_tokens, rank),
            self.vocabulary.rank_of(rank, self.token[next_positions]),
        )
        if new_pair_ranks.min() > rank:
            return positions
        last_outranked = np.maximum.accumulate(
            np.where(new_pair_ranks < rank, positions, -1)
        )
        word_starts = self.offsets[
            np.searchsorted(self.offsets, positions, "right") - 1
        ]
        return positions[np.append(-1, last_outranked[:-1]) < word_starts]
