"""Deduplicate substrings across documents using seed-and-extend matching.

Documents are joined on their winnowed anchors. Each occurrence of an anchor is paired only with the earliest one, so a
common passage costs one pair per copy. Each match is extended word by word in both directions and kept if it reaches
the length threshold. Overlapping matches from neighbouring anchors are merged into maximal repeats.

When an extension stops at a mismatch, two later documents may still match each other. Windows that extend past the
mismatch are compared with one another, which makes the result exact up to 64-bit hash collisions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    call_function,
    col,
    concat,
    first,
    inline,
    lit,
    octet_length,
    pmod,
    replace,
    reverse,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from routecast.llm.documents import DOCUMENT_KEY
from routecast.llm.minimisers import Winnowing, find_hot_anchors, find_shared_seeds
from routecast.llm.repeats import remove_repeats, find_maximal_repeats
from routecast.operators.skew import get_shuffle_partitions

SHORT_PASSAGES = Winnowing(window=13, anchor=6)


def remove_repeated_substrings(
    documents: DataFrame, winnowing: Winnowing = SHORT_PASSAGES
) -> DataFrame:
    """Remove every window of words that also occurs in a document with a smaller id; see ``remove_repeats``.

    Windows are matched against the original input. Repeats within a document, or between rows with the same id, are
    kept. Texts shorter than one window are unchanged. Null ids sort last.
    """
    return remove_repeats(documents, find_repeated_substrings(documents, winnowing))


def find_repeated_substrings(
    documents: DataFrame, winnowing: Winnowing = SHORT_PASSAGES
) -> DataFrame:
    """Return the spans that ``remove_repeated_substrings`` removes; see ``find_maximal_repeats``."""
    seeds = find_shared_seeds(documents, winnowing, with_anchor_words=False)
    pairs = _pair_with_earliest_seed(seeds, find_hot_anchors(documents, winnowing))
    return find_maximal_repeats(_select_matches(_extend_seed_pairs(pairs), winnowing))


def _pair_with_earliest_seed(seeds: DataFrame, is_hot: Column | None) -> DataFrame:
    """Add each anchor's earliest seed as ``source``. Hot anchors are salted (``is_split``) and get one per salt."""
    seeds = seeds.withColumn("is_split", lit(False) if is_hot is None else is_hot)
    salt = when(
        col("is_split"),
        pmod(F.hash("doc_id", "position"), get_shuffle_partitions(seeds)),
    )
    earliest_seed = first(struct("doc_id", "before", "after"))
    return seeds.withColumn(
        "source",
        earliest_seed.over(
            Window.partitionBy("anchor", salt).orderBy("doc_id", "position")
        ),
    )


def _extend_seed_pairs(pairs: DataFrame) -> DataFrame:
    """Add each seed's context word counts and its ``left`` and ``right`` match lengths against the source."""
    for context_col, length_col, order_from_anchor in (
        ("before", "left", reverse),
        ("after", "right", lambda words: words),
    ):
        context = col(context_col)
        source_context = col("source")[context_col]
        word_count = octet_length(context) - octet_length(replace(context, lit(" ")))
        word_matches = zip_with(
            order_from_anchor(_split_excerpt(context)),
            order_from_anchor(_split_excerpt(source_context)),
            lambda x, y: x.eqNullSafe(y),
        )
        match_length = when(context == source_context, word_count).otherwise(
            array_position(word_matches, False).cast("int") - 1
        )
        pairs = pairs.withColumns(
            {f"n_{context_col}": word_count, length_col: match_length}
        )
    return pairs


def _select_matches(extended_pairs: DataFrame, winnowing: Winnowing) -> DataFrame:
    """Return matches with an earlier document that meet the length threshold, plus windows the source can't resolve."""
    left, right, n_before, n_after = map(col, ("left", "right", "n_before", "n_after"))
    context_size = winnowing.window - winnowing.anchor
    has_earlier_source = col("source.doc_id") < col("doc_id")

    def build_span(
        left_words: Column, right_words: Column, window_hash: Column
    ) -> Column:
        start = col("position") - left_words
        end = col("position") + winnowing.anchor + right_words
        return struct(
            start.alias("start"), end.alias("end"), window_hash.alias("window_hash")
        )

    def is_unresolved(left_words: Column) -> Column:
        # For a salted anchor, one salt bucket's source may itself be a duplicate of another bucket's source.
        return (
            (left_words > left)
            | (context_size - left_words > right)
            | (col("is_split") & ~has_earlier_source)
        )

    def build_unresolved_window(left_words: Column) -> Column:
        left_context = call_function(
            "substring_index", concat(lit(" "), "before"), lit(" "), -1 - left_words
        )
        right_context = call_function(
            "substring_index", col("after"), lit(" "), context_size - left_words
        )
        return build_span(
            left_words, context_size - left_words, xxhash64(left_context, right_context)
        )

    match = F.filter(
        array(build_span(left, right, lit(None).cast("long"))),
        lambda _: has_earlier_source & (left + right >= context_size),
    )
    unresolved_windows = transform(
        F.filter(sequence(context_size - n_after, n_before), is_unresolved),
        build_unresolved_window,
    )
    return extended_pairs.select(
        *DOCUMENT_KEY, "anchor", inline(concat(match, unresolved_windows))
    )


def _split_excerpt(excerpt: Column) -> Column:
    return array_remove(split(excerpt, " "), "")
