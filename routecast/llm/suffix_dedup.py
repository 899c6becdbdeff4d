"""Deduplicate long passages across documents using a sparse suffix array (based on Lee et al., 2022).

Only suffixes that start at a minimiser are kept, each truncated to what is needed to detect a threshold-length repeat.
They are range-partitioned and sorted lexicographically, and the longest common prefix (LCP) of adjacent suffixes gives
each match's right extent. Suffixes with a long enough LCP form an interval, within which matches are extended left.

The sorted array can be split anywhere, so a passage shared by a third of the corpus is spread over many tasks. When a
minimiser's suffixes span a chunk boundary, each chunk emits the windows it found no earlier copy of, and those are
compared in a later stage. The result is exact up to 64-bit hash collisions.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from routecast.llm.minimisers import Winnowing, find_shared_seeds
from routecast.llm.repeats import MATCH_SCHEMA, remove_repeats, find_maximal_repeats
from routecast.llm.words import Words, iter_chunk_slices, mark_run_starts, mix64
from routecast.workspace import materialize_to_parquet

LONG_PASSAGES = Winnowing(window=50, anchor=16)


def remove_repeated_passages(
    documents: DataFrame, winnowing: Winnowing = LONG_PASSAGES
) -> DataFrame:
    """Remove passages of at least one window that also occur in a document with a smaller id; see ``remove_repeats``.

    The earliest document keeps the passage. Repeats within a document, or between rows with the same id, are kept.
    Texts shorter than one window are unchanged. Null ids sort last.
    """
    return remove_repeats(documents, find_repeated_passages(documents, winnowing))


def find_repeated_passages(
    documents: DataFrame, winnowing: Winnowing = LONG_PASSAGES
) -> DataFrame:
    """Return the spans that ``remove_repeated_passages`` removes; see ``find_maximal_repeats``."""

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            match_suffixes(batch[chunk], winnowing)
            for batch in batches
            for chunk in iter_chunk_slices(batch["after"])
        )

    return find_maximal_repeats(
        build_sparse_suffix_array(documents, winnowing).mapInArrow(
            match_batches, MATCH_SCHEMA
        )
    )


def build_sparse_suffix_array(documents: DataFrame, winnowing: Winnowing) -> DataFrame:
    """Return the globally sorted suffixes (``after``) that start at minimisers shared by multiple documents."""
    sort_columns = ["after", "doc_id", "position"]
    suffixes = materialize_to_parquet(
        find_shared_seeds(documents, winnowing, with_anchor_words=True), "suffixes"
    )
    return suffixes.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    )


def match_suffixes(suffixes: pa.RecordBatch, winnowing: Winnowing) -> pa.RecordBatch:
    """Return the matches within a contiguous chunk of the suffix array, as ``MATCH_SCHEMA`` rows."""
    window_size = winnowing.window
    doc_ids = suffixes["doc_id"].to_numpy()
    right_hashes, n_right = _compute_cumulative_hashes(
        Words.of(suffixes["after"]), window_size, backwards=False
    )
    left_hashes, n_left = _compute_cumulative_hashes(
        Words.of(suffixes["before"]), window_size - winnowing.anchor, backwards=True
    )

    lcp = np.append(0, (right_hashes[1:, 1:] == right_hashes[1:, :-1]).sum(axis=0))
    minimiser_ids = np.cumsum(lcp < winnowing.anchor)
    at_boundary = (minimiser_ids == minimiser_ids[0]) | (
        minimiser_ids == minimiser_ids[-1]
    )

    max_left, max_right = np.zeros((2, len(suffixes)), np.int32)
    unresolved_batches = []
    for left in range(window_size - winnowing.anchor + 1):
        right = window_size - left
        rows = np.flatnonzero((n_left >= left) & (n_right >= right))
        interval_ids = np.cumsum(lcp < right)
        rows = rows[
            np.lexsort((doc_ids[rows], left_hashes[left, rows], interval_ids[rows]))
        ]
        is_run_start = mark_run_starts(interval_ids[rows], left_hashes[left, rows])
        is_duplicate = (
            doc_ids[rows] > doc_ids[rows[is_run_start]][np.cumsum(is_run_start) - 1]
        )

        duplicate_rows = rows[is_duplicate]
        unresolved_rows = rows[~is_duplicate & at_boundary[rows]]
        max_left[duplicate_rows], max_right[duplicate_rows] = left, np.maximum(
            max_right[duplicate_rows], right
        )
        window_hashes = (
            mix64(left_hashes[left, unresolved_rows])
            + right_hashes[right, unresolved_rows]
        ).view(np.int64)
        unresolved_batches.append(
            _build_match_batch(
                suffixes, unresolved_rows, left, right, pa.array(window_hashes)
            )
        )

    duplicate_rows = np.flatnonzero(max_right)
    resolved_batch = _build_match_batch(
        suffixes,
        duplicate_rows,
        max_left[duplicate_rows],
        max_right[duplicate_rows],
        pa.nulls(len(duplicate_rows), pa.int64()),
    )
    return pa.concat_batches([resolved_batch, *unresolved_batches])


def _compute_cumulative_hashes(
    words: Words, max_words: int, backwards: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes and per-text word counts. Entry ``[n, t]`` hashes the first (or last) ``n`` words of text ``t``."""
    word_counts = words.counts()
    word_hashes = np.append(words.hashes(), np.uint64(0))
    hashes = np.zeros((max_words + 1, len(word_counts)), np.uint64)
    for offset in range(max_words):
        word_indices = (
            words.first[1:] - 1 - offset if backwards else words.first[:-1] + offset
        )
        hashes[offset + 1] = mix64(
            hashes[offset]
            + word_hashes[np.where(offset < word_counts, word_indices, -1)]
        )
    return hashes, word_counts


def _build_match_batch(
    suffixes: pa.RecordBatch,
    rows: np.ndarray,
    left: np.ndarray | int,
    right: np.ndarray | int,
    window_hashes: pa.Array,
) -> pa.RecordBatch:
    selected = suffixes.select(["doc_id", "text_hash", "anchor", "position"]).take(rows)
    positions = selected["position"].to_numpy()
    columns = {"doc_id": selected["doc_id"], "text_hash": selected["text_hash"]}
    columns |= {"start": positions - left, "end": positions + right}
    return pa.record_batch(
        columns | {"anchor": selected["anchor"], "window_hash": window_hashes}
    )
