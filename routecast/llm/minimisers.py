"""Sample text positions by content, and find the samples that are shared across documents.

A window's *anchor*, or minimiser, is its word n-gram with the lowest hash. Selecting anchors this way is known as
winnowing (Schleimer et al., 2003). Identical windows select the same anchor at the same offset wherever they occur,
so every repeat at least one window long contains a shared anchor.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    nullif,
    struct,
)

from routecast.llm.documents import document_key_columns, join_on_doc_id
from routecast.llm.words import (
    Words,
    iter_chunk_slices,
    concat_ranges,
    mark_run_starts,
    mix64,
)
from routecast.operators.skew import find_hot_keys, get_shuffle_partitions

# Sentinel for a null id during text comparison, so that such documents sort last.
MAX_DOC_ID = (1 << 63) - 1

_OCCURRENCE_SCHEMA = "anchor long, doc_id long, ordinal int, is_shared boolean"
_SEED_SCHEMA = "anchor long, doc_id long, text_hash long, position int, before binary, after binary"
_MARK_BITS = 64
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class Winnowing:
    """Window and anchor lengths, in words. The window length is the minimum repeat length to detect.

    Shorter anchors give fewer samples, about two per ``window - anchor + 2`` words, but more chance matches.
    """

    window: int
    anchor: int

    def __post_init__(self):
        if not 1 <= self.anchor <= self.window:
            raise ValueError(
                "an anchor needs at least one word, and at most those of a window"
            )


@dataclass(frozen=True)
class Anchors:
    """The anchors of a batch of texts. Anchor ``i`` is in text ``text[i]``, at batch-wide word index ``at[i]``.

    The windows that select it span the words from ``start[i]`` to ``end[i]`` (exclusive).
    """

    hashes: np.ndarray
    text: np.ndarray
    at: np.ndarray
    start: np.ndarray
    end: np.ndarray

    @classmethod
    def of(cls, words: Words, settings: Winnowing) -> "Anchors":
        """Select the anchor of every window, breaking hash ties by leftmost position."""
        word_hashes = words.hashes()
        ngram_hashes = word_hashes.copy()
        for shift in range(1, settings.anchor):
            ngram_hashes *= _GOLDEN_RATIO
            ngram_hashes[:-shift] += word_hashes[shift:]
        ngram_hashes = mix64(ngram_hashes)

        window_minima = ngram_hashes & ~_LOW_32_BITS_MASK | np.arange(
            len(ngram_hashes), dtype=np.uint64
        )
        width = 1
        while shift := min(width, settings.window - settings.anchor + 1 - width):
            window_minima = np.minimum(window_minima[:-shift], window_minima[shift:])
            width = width + shift

        window_starts = concat_ranges(
            words.first[:-1], np.maximum(words.counts() - settings.window + 1, 0)
        )
        min_positions = (window_minima[window_starts] & _LOW_32_BITS_MASK).view(
            np.int64
        )
        run_starts = np.flatnonzero(mark_run_starts(min_positions))
        positions = min_positions[run_starts]
        starts = window_starts[run_starts]
        ends = (
            starts
            + np.diff(run_starts, append=len(min_positions))
            - 1
            + settings.window
        )
        return cls(
            ngram_hashes[positions].view(np.int64),
            np.searchsorted(words.first, positions, "right") - 1,
            positions,
            starts,
            ends,
        )

    def ordinals(self) -> np.ndarray:
        """Return each anchor's zero-based index within its text."""
        return np.arange(len(self.text)) - np.searchsorted(self.text, self.text)


def find_shared_seeds(
    documents: DataFrame, settings: Winnowing, with_anchor_words: bool
) -> DataFrame:
    """Return every *seed*: an occurrence of an ``anchor`` that appears in more than one document.

    Each seed has its document key, its word ``position``, and the context ``before`` and ``after`` the anchor: the
    words of the windows that select it, each followed by a space. If ``with_anchor_words`` is set, ``after`` includes
    the anchor's own words. Anchors are first matched by hash alone, and a per-document bitmap with one bit per anchor
    then identifies those whose context must be extracted.
    """

    def map_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_extract_anchor_occurrences(batch, settings) for batch in batches)

    def map_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[chunk_slice]
            for batch in batches
            for chunk_slice in iter_chunk_slices(batch["text"])
        )
        return (_extract_seeds(chunk, settings, with_anchor_words) for chunk in chunks)

    texts = documents.select(*document_key_columns(), "text")
    non_null_id = coalesce("doc_id", lit(MAX_DOC_ID)).alias("doc_id")
    by_anchor = Window.partitionBy("anchor")
    is_shared = col("is_shared") | (
        F.min("doc_id").over(by_anchor) < F.max("doc_id").over(by_anchor)
    )
    occurrences = (
        texts.select(non_null_id, "text")
        .mapInArrow(map_occurrences, _OCCURRENCE_SCHEMA)
        .withColumn("is_shared", is_shared)
    )

    by_block = occurrences.filter("is_shared").groupBy(
        "doc_id", expr(f"ordinal div {_MARK_BITS}").alias("block")
    )
    blocks = by_block.agg(
        expr(f"bit_or(shiftleft(1L, ordinal % {_MARK_BITS}))").alias("bits")
    )
    bitmaps = blocks.groupBy("doc_id").agg(
        collect_list(struct("block", "bits")).alias("marks")
    )
    texts_with_bitmaps = join_on_doc_id(
        texts, bitmaps.select(explode_original_ids(), "marks"), how="inner"
    )
    seeds = texts_with_bitmaps.select(
        non_null_id, "text_hash", "text", "marks"
    ).mapInArrow(map_seeds, _SEED_SCHEMA)
    return seeds.withColumns(
        {side: col(side).cast("string") for side in ("before", "after")}
    )


def explode_original_ids() -> Column:
    """Explode a null-filled ``doc_id`` into its possible original values: itself, plus null for ``MAX_DOC_ID``."""
    return explode(
        array_distinct(array("doc_id", nullif("doc_id", lit(MAX_DOC_ID))))
    ).alias("doc_id")


def find_hot_anchors(documents: DataFrame, settings: Winnowing) -> Column | None:
    """Return a predicate matching each ``anchor`` too frequent for one task, or None if there are no anchors.

    Most occurrences of a hot anchor are in batches where it is frequent. Anchors that are rare within a batch are
    counted as null, which keeps the shuffle small.
    """
    frequency_threshold = 1 / (8 * get_shuffle_partitions(documents))

    def extract_frequent_anchors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for texts in (batch["text"] for batch in batches):
            hashes = np.concatenate(
                [
                    Anchors.of(Words.of(texts[chunk_slice]), settings).hashes
                    for chunk_slice in iter_chunk_slices(texts)
                ]
            )
            values, counts = np.unique(hashes, return_counts=True)
            is_rare = counts <= max(frequency_threshold * len(hashes), 1)
            yield pa.record_batch(
                {"anchor": pa.array(values.repeat(counts), mask=is_rare.repeat(counts))}
            )

    return find_hot_keys(
        documents.select("text").mapInArrow(extract_frequent_anchors, "anchor long"),
        ["anchor"],
    )


def _extract_anchor_occurrences(
    batch: pa.RecordBatch, settings: Winnowing
) -> pa.RecordBatch:
    """Return all anchor occurrences in a batch, salted to avoid hot keys.

    An anchor found in two documents of the batch is already known to be shared. Its first and last rows keep the
    original hash so that other batches can match it; the rest are flagged as shared and salted.
    """
    chunk_results = []
    for chunk_slice in iter_chunk_slices(batch["text"]):
        words = Words.of(batch["text"][chunk_slice])
        anchors = Anchors.of(words, settings)
        doc_ids = batch["doc_id"][chunk_slice].to_numpy()[anchors.text]
        chunk_results.append(
            (anchors.hashes, doc_ids, anchors.ordinals().astype(np.int32))
        )
    hashes, doc_ids, ordinals = map(np.concatenate, zip(*chunk_results))

    order = np.lexsort((doc_ids, hashes))
    is_run_start = mark_run_starts(hashes[order])
    is_run_end = np.roll(is_run_start, -1)
    is_shared = np.empty(len(order), bool)
    is_shared[order] = (doc_ids[order[is_run_start]] < doc_ids[order[is_run_end]])[
        np.cumsum(is_run_start) - 1
    ]
    salted_rows = order[is_shared[order] & ~is_run_start & ~is_run_end]
    salt = mix64(
        mix64(doc_ids[salted_rows].view(np.uint64))
        + ordinals[salted_rows].astype(np.uint64)
    )
    hashes[salted_rows] += salt.view(np.int64)
    return pa.record_batch(
        {
            "anchor": hashes,
            "doc_id": doc_ids,
            "ordinal": ordinals,
            "is_shared": is_shared,
        }
    )


def _extract_seeds(
    batch: pa.RecordBatch, settings: Winnowing, with_anchor_words: bool
) -> pa.RecordBatch:
    """Return the anchors flagged in each text's ``marks`` bitmap, with their surrounding words."""
    words = Words.of(batch["text"])
    anchors = Anchors.of(words, settings)
    blocks, bits = (field.to_numpy() for field in batch["marks"].flatten().flatten())
    row_indexes = np.repeat(
        np.arange(len(batch)), pc.list_value_length(batch["marks"]).to_numpy()
    )
    entry_indexes, bit_offsets = np.nonzero(
        np.unpackbits(bits.view(np.uint8), bitorder="little").reshape(-1, _MARK_BITS)
    )
    seed_keys = (
        row_indexes[entry_indexes] << 32
        | blocks[entry_indexes] * _MARK_BITS + bit_offsets
    )
    is_seed = np.isin(
        anchors.text << 32 | anchors.ordinals(), seed_keys, assume_unique=True
    )

    normalized_text, offsets = words.single_spaced()

    def extract_context(starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        bounds = zip(offsets[starts[is_seed]].tolist(), offsets[ends[is_seed]].tolist())
        return pa.array(
            [normalized_text[start:end] for start, end in bounds], pa.binary()
        )

    text_indexes = anchors.text[is_seed]
    columns = {
        "anchor": anchors.hashes[is_seed],
        "doc_id": batch["doc_id"].take(text_indexes),
        "text_hash": batch["text_hash"].take(text_indexes),
        "position": (anchors.at[is_seed] - words.first[text_indexes]).astype(np.int32),
        "before": extract_context(anchors.start, anchors.at),
        "after": extract_context(
            anchors.at + (0 if with_anchor_words else settings.anchor), anchors.end
        ),
    }
    return pa.record_batch(columns)
