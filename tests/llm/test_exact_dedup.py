import hashlib
import re

import pyarrow.parquet as pq
import pytest

from routecast.llm.exact_dedup import DigestIndex
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_rows_with_clashing_columns,
    document,
    plan_of,
    table,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows


def brute_force(rows):
    for doc_id, text, *_ in rows:
        matching_ids = [other[0] for other in rows if (other[1] or "") == (text or "")]
        keep_id = max(
            (other_id for other_id in matching_ids if other_id is not None),
            default=None,
        )
        yield doc_id, keep_id, len(matching_ids), doc_id == keep_id, hashlib.sha256(
            (text or "").encode()
        ).hexdigest()


def texts(spark, **ids_by_text):
    return table(
        spark,
        [document(doc_id, text) for text, ids in ids_by_text.items() for doc_id in ids],
    )


def test_admit_matches_brute_force_on_edge_cases_and_hot_key(spark, tmp_path):
    rows = (
        EDGE_CASE_DOCUMENTS
        + [document(100 + n, "hot") for n in range(40)]
        + [document(200, "Hot"), document(201, "hot ")]
    )
    result_df = DigestIndex(spark, str(tmp_path)).admit(
        with_clashing_columns(table(spark, rows))
    )
    assert_same_rows(collect_sorted_rows(result_df), brute_force(rows))
    assert not re.search("Python|Arrow|Pandas", plan_of(result_df))


def test_deduplicate_keeps_one_row_per_text_and_preserves_columns(spark, tmp_path):
    deduplicated_df = DigestIndex(spark, str(tmp_path)).deduplicate(
        with_clashing_columns(table(spark, EDGE_CASE_DOCUMENTS))
    )
    expected = {
        row
        for row, result in zip(EDGE_CASE_DOCUMENTS, brute_force(EDGE_CASE_DOCUMENTS))
        if result[3]
    }
    assert_rows_with_clashing_columns(deduplicated_df, expected)


def test_reopened_index_deduplicates_new_batches_against_stored_digests(
    spark, tmp_path
):
    path = str(tmp_path / "it's an index")
    DigestIndex(spark, path, buckets=3).admit(texts(spark, old=[1, 2]))
    for catalog_table in spark.catalog.listTables(pattern="digest_index_*"):
        spark.sql(f"DROP TABLE {catalog_table.name}")

    index = DigestIndex(spark, path)
    expected = [(7, 2, 1, False), (8, 9, 2, False), (9, 9, 2, True)]
    for _ in range(2):
        assert (
            collect_sorted_rows(
                index.admit(texts(spark, old=[7], new=[8, 9])).drop("text_sha256")
            )
            == expected
        )
    assert (index.buckets, collect_sorted_rows(index.entries().select("keep_id"))) == (
        3,
        [(2,), (9,)],
    )
    with pytest.raises(ValueError, match="3 buckets"):
        DigestIndex(spark, path, buckets=4)


def test_index_is_bucketed_sorted_and_not_shuffled_in_join(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path / "grown"), buckets=4)
    for start in (0, 40):
        index.admit(
            table(
                spark,
                [document(doc_id, str(doc_id)) for doc_id in range(start, start + 60)],
            )
        )
    plan = plan_of(
        index.unseen(spark.range(9).selectExpr("binary(string(id)) AS digest"))
    )
    assert (
        re.search("SortMergeJoin.*LeftAnti", plan)
        and "Bucketed: true" in plan
        and plan.count("Exchange") == 1
    )

    index.copy_to(str(tmp_path / "compact"), buckets=2)
    file_digests = [
        pq.read_table(file)["digest"].to_pylist()
        for file in (tmp_path / "compact").rglob("part-*.parquet")
    ]
    assert (
        len(file_digests) == 2
        and sum(map(len, file_digests)) == 100
        and all(digests == sorted(digests) for digests in file_digests)
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert DigestIndex(spark, str(tmp_path)).deduplicate(table(spark, [])).count() == 0
