"""Test substring and suffix-array deduplication against a brute-force search over all windows."""

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from routecast.llm.minimisers import (
    MAX_DOC_ID,
    Anchors,
    Winnowing,
    find_hot_anchors,
    find_shared_seeds,
)
from routecast.llm.substring_dedup import remove_repeated_substrings
from routecast.llm.suffix_dedup import (
    remove_repeated_passages,
    build_sparse_suffix_array,
)
from routecast.llm.words import Words
from tests.llm.support import (
    CLASHING_COLUMNS,
    EDGE_CASE_DOCUMENTS,
    document,
    generate_text,
    table,
    with_clashing_columns,
    tokenize_words,
)
from tests.support import assert_same_rows, collect_sorted_rows

parametrize_removers = pytest.mark.parametrize(
    "remove", [remove_repeated_substrings, remove_repeated_passages]
)


def brute_force(rows, width):
    """Yield the document id, word count, removed word count and remaining words for each row."""

    def hash_windows(text):
        words = tokenize_words(text)
        return enumerate(
            hash(tuple(words[start : start + width]))
            for start in range(len(words) - width + 1)
        )

    def nulls_last_key(doc_id):
        return (doc_id is None, doc_id or 0)

    first_doc_by_hash = {}
    for doc_id, text, *_ in sorted(rows, key=lambda row: nulls_last_key(row[0])):
        for _, window_hash in hash_windows(text):
            first_doc_by_hash.setdefault(window_hash, doc_id)
    for doc_id, text, *_ in rows:
        removed_positions = {
            start + n
            for start, window_hash in hash_windows(text)
            if first_doc_by_hash[window_hash] != doc_id
            for n in range(width)
        }
        yield doc_id, len(tokenize_words(text)), len(removed_positions), [
            word
            for n, word in enumerate(tokenize_words(text))
            if n not in removed_positions
        ]


def summarize_results(rows):
    return [
        (row.doc_id, row.n_words, row.n_removed, tokenize_words(row.text))
        for row in rows
    ]


@given(
    st.lists(st.text("ab c", max_size=60), max_size=5),
    st.integers(1, 3),
    st.integers(0, 5),
)
def test_each_window_has_one_anchor_determined_by_its_words(
    texts, anchor_width, max_offset
):
    width = anchor_width + max_offset
    tokenized = Words.of(pa.array(texts, pa.string()))
    anchors = Anchors.of(tokenized, Winnowing(width, anchor_width))
    words = [word for text in texts for word in tokenize_words(text)]
    window_anchors = [
        (tuple(words[start : start + width]), position - start, anchor_hash)
        for anchor_hash, position, span_start, span_end in zip(
            anchors.hashes, anchors.at, anchors.start, anchors.end
        )
        for start in range(span_start, span_end - width + 1)
    ]
    assert len(window_anchors) == sum(
        max(len(tokenize_words(text)) - width + 1, 0) for text in texts
    )
    assert len(set(window_anchors)) == len({window for window, _, _ in window_anchors})
    assert all(0 <= offset <= max_offset for _, offset, _ in window_anchors)


@pytest.mark.parametrize(
    ("remove", "width"),
    [(remove_repeated_substrings, 13), (remove_repeated_passages, 50)],
)
def test_default_threshold_matches_brute_force_on_injected_passages_and_edge_cases(
    spark, remove, width
):
    rows = [*EDGE_CASE_DOCUMENTS, document(MAX_DOC_ID, generate_text("shared", 70))]
    for length in (width - 1, width, width + 1, 3 * width):
        ids, passage = range(100 * length, 100 * length + 12), generate_text(
            f"passage {length}", length
        )
        rows += [
            document(
                n,
                f"{generate_text(n, n % 4)} {passage} {generate_text(-n - 0.5, n % 3)}",
            )
            for n in ids
        ]
    rows += [
        document(90_000, generate_text("own", 70) + " " + generate_text("own", 70)),
        *(document(n, "a " * 999) for n in (50, 51)),
    ]

    result = remove(with_clashing_columns(table(spark, rows))).collect()
    assert_same_rows(summarize_results(result), brute_force(rows, width))
    assert all(list(row[5:-3]) == CLASHING_COLUMNS for row in result)
    assert {tuple(row[:5]) for row in result if not row.n_removed} <= set(rows)


@parametrize_removers
def test_handles_many_partial_matches_with_small_arrow_batches(spark, set_conf, remove):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "25")
    rows = [
        document(n, generate_text(n, n, vocabulary=3 + n % 2 * 5)) for n in range(120)
    ]
    result = remove(table(spark, rows), Winnowing(window=8, anchor=3)).collect()
    assert_same_rows(summarize_results(result), brute_force(rows, 8))
    assert (
        0.1
        < sum(row.n_removed for row in result) / sum(row.n_words for row in result)
        < 0.9
    )


@parametrize_removers
def test_hot_passage_triggers_skew_handling_and_is_kept_once(spark, remove):
    winnowing = Winnowing(window=8, anchor=3)
    passage = generate_text("hot", 8)
    rows = [
        document(
            n,
            f"{generate_text(n, n % 2, 3)} {passage} {generate_text(-n - 0.5, n % 3, 2)}",
        )
        for n in range(150)
    ]
    documents_df = table(spark, rows)
    seeds_df = find_shared_seeds(documents_df, winnowing, with_anchor_words=False)
    assert seeds_df.filter(find_hot_anchors(documents_df, winnowing)).count() >= 150
    assert_same_rows(
        summarize_results(remove(documents_df, winnowing).collect()),
        brute_force(rows, 8),
    )


@parametrize_removers
def test_removes_maximal_spans_and_preserves_remaining_whitespace(spark, remove):
    rows = [
        document(1, "a b c d"),
        document(2, "e f g"),
        document(3, "  x\n\na  b\tc d e f g y,\nz b c d\n"),
    ]
    cleaned_row = (
        remove(table(spark, rows), Winnowing(window=3, anchor=2))
        .filter("doc_id = 3")
        .first()
    )
    assert (cleaned_row.text, [tuple(span) for span in cleaned_row.spans]) == (
        "  x\n\ny,\nz ",
        [(1, 8), (10, 13)],
    )


@parametrize_removers
def test_empty_input_returns_no_rows(spark, remove):
    assert remove(table(spark, [])).collect() == []


def test_suffix_array_is_sparse_sorted_and_spreads_hot_passage_across_partitions(spark):
    suffixes_df = build_sparse_suffix_array(
        table(spark, [document(n, generate_text(0, 22)) for n in range(200)]),
        Winnowing(20, 4),
    )
    suffix_rows = suffixes_df.selectExpr(
        "after", "spark_partition_id() AS task"
    ).collect()
    assert (
        200 <= len(suffix_rows) <= 600
        and suffix_rows == sorted(suffix_rows)
        and len({row.task for row in suffix_rows}) == 4
    )
    assert len(collect_sorted_rows(suffixes_df.select("after").distinct())) <= 3
