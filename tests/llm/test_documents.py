"""Tests for joining annotations back to documents when they are too large to broadcast, as on a large corpus."""

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from routecast.llm.documents import (
    document_key_columns,
    select_kept_documents,
    join_annotations,
)
from routecast.llm.minimisers import Winnowing, find_shared_seeds
from routecast.llm.suffix_dedup import remove_repeated_passages
from routecast.operators import joins
from routecast.workspace import unique_name
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_rows_with_clashing_columns,
    document,
    plan_of,
    generate_text,
    table,
    with_clashing_columns,
)
from tests.llm.test_repeats import brute_force, summarize_results
from tests.support import assert_same_rows


@pytest.fixture(autouse=True)
def nothing_is_broadcast(monkeypatch, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(
        joins, "_size_in_bytes", lambda _: joins.MAX_BROADCAST_BYTES + 1
    )


def test_documents_bucketed_by_id_are_not_shuffled(spark, set_conf):
    set_conf("spark.sql.requireAllClusterKeysForCoPartition", "false")
    rows = [
        document(n, f"{generate_text(n, 9)} {generate_text(n % 7 + 0.5, 12)}")
        for n in range(60)
    ]
    table_name = unique_name("corpus")
    table(spark, rows).write.bucketBy(5, "doc_id").saveAsTable(table_name)
    documents_df = spark.table(table_name)
    winnowing = Winnowing(window=8, anchor=3)

    deduplicated_df = remove_repeated_passages(documents_df, winnowing)
    filtered_df = select_kept_documents(
        documents_df,
        documents_df.select(*document_key_columns(), (col("doc_id") < 9).alias("kept")),
    )

    for plan in map(
        plan_of,
        (
            deduplicated_df,
            filtered_df,
            find_shared_seeds(documents_df, winnowing, with_anchor_words=True),
        ),
    ):
        assert "Bucketed: true" in plan and plan.count("Exchange") == 1
    assert_same_rows(summarize_results(deduplicated_df.collect()), brute_force(rows, 8))
    assert_same_rows(map(tuple, filtered_df.collect()), rows[:9])


def test_heavily_duplicated_document_is_spread_across_partitions(spark):
    documents_df = table(spark, [document(1, "again")] * 400).repartition(16)
    annotated_df, annotation_col = join_annotations(
        documents_df,
        documents_df.select(*document_key_columns(), lit(7).alias("mark")).distinct(),
    )
    partition_counts = (
        annotated_df.filter(col(annotation_col)["mark"] == 7)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert (
        sum(row["count"] for row in partition_counts) == 400
        and max(row["count"] for row in partition_counts) <= 250
    )


def test_shuffle_join_matches_broadcast_join_on_edge_cases(spark):
    documents_df = with_clashing_columns(table(spark, EDGE_CASE_DOCUMENTS))
    keep_flags_df = documents_df.select(
        *document_key_columns(),
        documents_df.text.startswith("w").eqNullSafe(True).alias("kept"),
    )

    filtered_df = select_kept_documents(documents_df, keep_flags_df)

    assert_rows_with_clashing_columns(
        filtered_df,
        {row for row in EDGE_CASE_DOCUMENTS if (row[1] or "").startswith("w")},
    )
    assert "Broadcast" not in plan_of(filtered_df)
