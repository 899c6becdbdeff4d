"""Merge matches into maximal repeats and remove them from texts. Spans are zero-based, end-exclusive word ranges."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    get,
    lit,
    sort_array,
    struct,
    zip_with,
)

from routecast.llm.documents import DOCUMENT_KEY, join_annotations
from routecast.llm.minimisers import explode_original_ids
from routecast.llm.words import Words, iter_chunk_slices
from routecast.operators.joins import salted_join
from routecast.workspace import materialize_to_parquet

MATCH_SCHEMA = (
    "doc_id long, text_hash long, start int, end int, anchor long, window_hash long"
)


def find_maximal_repeats(matches: DataFrame) -> DataFrame:
    """Return ``spans`` for each document with a repeat: sorted, disjoint, non-adjacent ``start``/``end`` ranges.

    ``matches`` follows ``MATCH_SCHEMA``. A row with a null ``window_hash`` is a confirmed repeat of an earlier
    document. Any other row is a candidate window, which is a repeat if a candidate in an earlier document has the
    same anchor and hash.
    """
    matches = materialize_to_parquet(matches, "matches")
    span_key = [*DOCUMENT_KEY, "start", "end"]
    window_key = ["anchor", "window_hash"]
    candidates = matches.filter("window_hash IS NOT NULL")
    doc_id_bounds = candidates.groupBy(*window_key).agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    )
    repeated_windows = materialize_to_parquet(
        doc_id_bounds.filter("first_id < last_id"), "repeated_windows"
    )
    duplicates = salted_join(
        candidates, repeated_windows, window_key, row_id=span_key, how="inner"
    ).filter("doc_id > first_id")

    confirmed_matches = (
        matches.filter("window_hash IS NULL")
        .select(*span_key)
        .union(duplicates.select(*span_key))
    )
    matches_by_document = confirmed_matches.groupBy(*DOCUMENT_KEY).agg(
        collect_set(struct("start", "end")).alias("matches")
    )
    boundaries = matches_by_document.withColumns(
        {side + "s": sort_array(f"matches.{side}") for side in ("start", "end")}
    )
    merged = boundaries.withColumn("spans", _merge_spans(col("starts"), col("ends")))
    return merged.select(explode_original_ids(), "text_hash", "spans")


def remove_repeats(documents: DataFrame, repeats: DataFrame) -> DataFrame:
    """Remove the spans from ``find_maximal_repeats`` and add ``n_words``, ``n_removed`` and ``spans`` columns.

    Each word is removed along with its trailing whitespace; all other formatting is preserved. Every row is returned,
    and null text stays null. ``n_words`` is the word count before removal.
    """

    @arrow_udf("text binary, n_words long")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _remove_spans(Words.of(texts[chunk_slice]), spans[chunk_slice])
                for chunk_slice in iter_chunk_slices(texts)
            ]
        )

    annotated, annotation_column = join_annotations(documents, repeats)
    result = remove_spans_udf("text", col(annotation_column)["spans"])
    spans = coalesce(col(annotation_column)["spans"], array())
    columns = {
        "text": coalesce(result["text"].cast("string"), "text"),
        "n_words": result["n_words"],
        "n_removed": aggregate(
            spans,
            lit(0).cast("long"),
            lambda total, span: total + span.end - span.start,
        ),
        "spans": spans,
    }
    return annotated.withColumns(columns).drop(annotation_column)


def _merge_spans(starts: Column, ends: Column) -> Column:
    """Merge spans given independently sorted starts and ends. A start greater than the previous end marks a gap."""
    merged_starts = F.filter(
        starts, lambda start, index: coalesce(start > get(ends, index - 1), lit(True))
    )
    merged_ends = F.filter(
        ends, lambda end, index: coalesce(get(starts, index + 1) > end, lit(True))
    )
    return zip_with(
        merged_starts,
        merged_ends,
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )


def _remove_spans(words: Words, spans: pa.Array) -> pa.Array:
    """Return each text with its spans removed (null if its spans are null), along with its original word count."""
    cleaned_texts = [None] * len(spans)
    for text_index in np.flatnonzero(spans.is_valid()):
        word_starts = np.append(
            words.starts[words.first[text_index] : words.first[text_index + 1]],
            words.offsets[text_index + 1] - 1,
        )
        starts, ends = (
            word_starts[boundaries.to_numpy()]
            for boundaries in spans[text_index].values.flatten()
        )
        retained_ranges = zip(
            [words.offsets[text_index], *ends], [*starts, word_starts[-1]]
        )
        cleaned_texts[text_index] = b"".join(
            words.data[start:end].data for start, end in retained_ranges
        )
    return pa.StructArray.from_arrays(
        [pa.array(cleaned_texts, pa.binary()), pa.array(words.counts())],
        ["text", "n_words"],
    )
