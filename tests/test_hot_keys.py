"""Tests for the operators that spread hot keys across tasks, checked against brute-force results."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, spark_partition_id

from routecast.operators.answers import count_answers_within, extract_envelopes
from routecast.operators.evaluation import PROBABILITY_COLUMNS, one_vs_rest_auc
from routecast.operators.frames import create_small_dataframe
from routecast.operators.joins import (
    join_lookup_table,
    build_key_prefilter,
    salted_join,
)
from routecast.operators.running import with_running_aggregates
from routecast.operators.skew import find_hot_keys
from routecast.plans import features, features_sql
from routecast.schema import DOUBLE, INT, LONG, MESSAGE_SCHEMA, TEXT, build_schema
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    make_message,
    collect_sorted_rows,
)


@pytest.fixture
def no_automatic_broadcast(set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")


def create_skewed_df(spark, num_rows=6000):
    return spark.range(num_rows).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )


def test_find_hot_keys_matches_only_frequent_keys(spark):
    df = create_skewed_df(spark, 60_000)
    assert collect_sorted_rows(
        df.filter(find_hot_keys(df, ["key"])).select("key").distinct()
    ) == [(7,), (None,)]
    assert find_hot_keys(df, ["id"]) is None


@pytest.mark.parametrize("block", [None, "position div 7", "0"])
def test_running_aggregates_span_block_boundaries(spark, block):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot", "hot", None, f"k{n % 9}"]), n, rng.choice([None, n % 11]))
        for n in range(200)
    ]
    df = create_small_dataframe(
        spark,
        rng.sample(rows, len(rows)),
        build_schema(key=TEXT, position=LONG, value=LONG),
    )
    aggregates = {"total": (F.sum, col("value")), "least": (F.min, col("value"))}

    result = with_running_aggregates(
        df, ["key"], ["position"], aggregates, block and expr(block)
    )

    def compute_expected_row(key, position, value):
        preceding = [
            v for k, p, v in rows if k == key and p < position and v is not None
        ]
        return (
            key,
            position,
            value,
            sum(preceding) if preceding else None,
            min(preceding, default=None),
        )

    assert_same_rows(
        collect_sorted_rows(result), [compute_expected_row(*row) for row in rows]
    )


def test_running_aggregates_distribute_single_group_across_partitions(spark, set_conf):
    set_conf("spark.sql.shuffle.partitions", "16")
    df = spark.range(8000).withColumn("key", lit("hot"))
    result = with_running_aggregates(df, ["key"], ["id"], {"rank": (F.sum, lit(1))})
    partition_counts = result.groupBy(spark_partition_id()).agg(count("rank")).collect()
    assert max(size for _, size in partition_counts) < 8000 / 3


@pytest.mark.parametrize("how", ["inner", "left", "semi"])
@pytest.mark.parametrize("max_broadcast_bytes", [0, 1 << 20])
def test_lookup_join_matches_plain_join(
    spark, no_automatic_broadcast, how, max_broadcast_bytes
):
    df = create_skewed_df(spark, 600)
    lookup_df = spark.range(300).selectExpr("id AS key", "string(id) AS label")
    joined = join_lookup_table(df, lookup_df, ["key"], ["id"], how, max_broadcast_bytes)
    assert collect_sorted_rows(joined) == collect_sorted_rows(
        df.join(lookup_df, "key", how)
    )


def test_lookup_join_supports_self_join_without_aqe(spark, odd_dir, set_conf):
    set_conf("spark.sql.adaptive.enabled", "false")
    assert_matches_sql(
        features.route_history_features(spark, odd_dir),
        odd_dir,
        features_sql.ROUTE_HISTORY_FEATURES,
    )


def test_lookup_join_broadcasts_only_within_size_limit(
    spark, no_automatic_broadcast, capsys
):
    df = create_skewed_df(spark)
    lookup_df = spark.range(10).selectExpr("id AS key", "repeat('x', 1000) AS label")
    join_lookup_table(
        df, lookup_df, ["key"], ["id"], max_broadcast_bytes=20_000
    ).explain()
    assert "Broadcast" in capsys.readouterr().out
    join_lookup_table(
        df, lookup_df, ["key"], ["id"], max_broadcast_bytes=10_000
    ).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_salted_join_balances_hot_and_null_keys(
    spark, no_automatic_broadcast, set_conf
):
    set_conf("spark.sql.shuffle.partitions", "16")
    joined = salted_join(
        create_skewed_df(spark),
        spark.range(6000).selectExpr("id AS key", "1 AS one"),
        ["key"],
        ["id"],
    )
    partition_counts = (
        joined.groupBy(spark_partition_id()).agg(count("*"), F.sum("one")).collect()
    )
    assert max(row[1] for row in partition_counts) < 6000 / 6


def test_key_prefilter_stays_selective_with_outlier_keys(spark):
    join_keys = [-70_000, 3, 900_000, 900_001]
    prefilter = build_key_prefilter(
        create_small_dataframe(
            spark, [[key] for key in (*join_keys, None)], build_schema(id=LONG)
        ),
        "id",
    )
    filtered_df = spark.range(-1_000_000, 1_000_000).filter(prefilter)
    assert filtered_df.filter(col("id").isin(join_keys)).count() == len(join_keys)
    assert filtered_df.count() < 200_000


def test_answer_counts_match_pairwise_comparison(spark):
    rng = random.Random(2)

    def generate_messages():
        return [
            make_message(
                n, None, key=rng.choice([1, 1, 2, n]), seconds=rng.randrange(40)
            )
            for n in range(150)
        ]

    requests = generate_messages()
    answers = generate_messages()
    envelopes = extract_envelopes(
        create_df(spark, requests, MESSAGE_SCHEMA),
        create_df(spark, answers, MESSAGE_SCHEMA),
    )
    result = count_answers_within(envelopes, 5_000_000)

    def compute_expected_row(request):
        matching_answers = (
            answer for answer in answers if answer["msg_key"] == request["msg_key"]
        )
        lags_seconds = [
            (answer["msg_time"] - request["msg_time"]).total_seconds()
            for answer in matching_answers
        ]
        lags_ms = [int(lag * 1000) for lag in lags_seconds if 0 <= lag <= 5]
        return (
            0,
            request["msg_offset"],
            request["msg_key"],
            len(lags_ms),
            min(lags_ms, default=None),
        )

    assert_same_rows(collect_sorted_rows(result), map(compute_expected_row, requests))


def test_auc_is_exact_when_tied_probabilities_span_partitions(spark, set_conf):
    set_conf("spark.sql.shuffle.partitions", "32")
    rng = random.Random(4)
    rows = [
        (
            n,
            rng.randrange(3),
            *(rng.choice([0.25, 0.25, rng.random()]) for _ in range(4)),
        )
        for n in range(300)
    ]
    schema = build_schema(
        flight_id=LONG, status=INT, **dict.fromkeys(PROBABILITY_COLUMNS, DOUBLE)
    )

    def compute_expected_row(label):
        positives = [row[2 + label] for row in rows if row[1] == label]
        negatives = [row[2 + label] for row in rows if row[1] != label]
        pair_scores = [(p > n) + (p == n) / 2 for p in positives for n in negatives]
        return (
            label,
            len(positives),
            len(negatives),
            sum(pair_scores) / len(pair_scores) if pair_scores else None,
        )

    assert_same_rows(
        collect_sorted_rows(
            one_vs_rest_auc(create_small_dataframe(spark, rows, schema))
        ),
        map(compute_expected_row, range(4)),
    )


@pytest.mark.parametrize(
    "payload",
    ["sequence(1, 500)", "array(struct(repeat('x', 4000)))", "binary(space(4000))"],
)
def test_nested_values_count_towards_broadcast_limit(spark, set_conf, capsys, payload):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    lookup_df = spark.range(1).selectExpr("id", f"{payload} AS payload")
    for limit, is_broadcast in ((3000, False), (5000, True)):
        join_lookup_table(
            spark.range(9), lookup_df, ["id"], ["id"], max_broadcast_bytes=limit
        ).explain()
        assert ("Broadcast" in capsys.readouterr().out) == is_broadcast


def test_key_prefilter_stays_selective_with_sparse_keys(spark):
    prefilter = build_key_prefilter(spark.range(0, 4097 * 4096, 4096), "id")
    assert 4097 <= spark.range(4097 * 4096).filter(prefilter).count() <= 4097 * 64
