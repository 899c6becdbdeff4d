import math
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from routecast.llm import vector_pages
from routecast.llm.vector_search import ApproximationFile, to_fixed_point
from tests.llm.support import table, with_clashing_columns
from tests.support import collect_sorted_rows

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force(vectors, queries, k, skip_own_id):
    for query_id, query in sorted(queries.items()):
        candidates = (
            item
            for item in vectors.items()
            if not (skip_own_id and item[0] == query_id)
        )
        ranking = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranking[:k], 1)
        )


def make_vector_page(vectors, bits):
    id_columns = {"page": [0] * len(vectors), "vec_id": range(len(vectors))}
    return vector_pages.build_quantised_page(
        pa.table({**id_columns, "vector": pa.array(vectors, pa.list_(pa.int64()))}),
        bits,
    )


def make_query_table(vector):
    return pa.table(
        {
            "query_id": [-1],
            "floor": [-math.inf],
            "vector": pa.array([vector], pa.list_(pa.int64())),
        }
    )


SMALL_VECTORS = st.lists(st.integers(-3, 3) | st.integers(-(10**9), 10**9), max_size=5)


@settings(deadline=None)
@given(
    st.lists(SMALL_VECTORS, min_size=1, max_size=30),
    SMALL_VECTORS,
    st.integers(1, 8),
    st.integers(1, 6),
)
def test_page_top_k_scores_are_exact_and_within_bounds(vectors, query, bits, k):
    page = make_vector_page(vectors, bits)
    expected = list(brute_force(dict(enumerate(vectors)), {-1: query}, k, False))
    top_k = vector_pages.refine_top_k(
        make_query_table(query), page, k, skip_own_id=False
    )
    assert [(row["vec_id"], row["score"]) for row in top_k.to_pylist()] == [
        row[2:] for row in expected
    ]

    bounds = (
        vector_pages.scan_bounds(make_query_table(query), page, k, False)
        .sort_by([("upper", "descending")])
        .to_pylist()
    )
    assert all(
        bound["lower"] <= row[3] <= bound["upper"]
        for bound, row in zip(bounds, expected, strict=True)
    )


def test_refinement_prunes_most_vectors_before_exact_scoring(monkeypatch):
    vectors = np.random.default_rng(0).integers(-99, 99, (2000, 16)).tolist()
    scored_vectors = []
    monkeypatch.setattr(
        vector_pages,
        "_exact_scores",
        lambda rows, query: scored_vectors.extend(rows) or rows @ query,
    )
    vector_pages.refine_top_k(
        make_query_table(vectors[0]),
        make_vector_page(vectors, bits=6),
        k=5,
        skip_own_id=False,
    )
    assert 5 <= len(scored_vectors) < 100


def test_raises_when_score_overflows_int64():
    with pytest.raises(OverflowError):
        vector_pages.refine_top_k(
            make_query_table([1 << 40]),
            make_vector_page([[1 << 40]], bits=4),
            k=1,
            skip_own_id=False,
        )


def test_search_across_pages_and_blocks_matches_brute_force_with_duplicates_and_edge_cases(
    spark, tmp_path
):
    rng = random.Random(0)
    vectors = {
        n: [90] * 6 if n % 3 == 0 else [rng.randint(-99, 99) for _ in range(6)]
        for n in range(-5, 200)
    }
    vectors |= {300: [], 301: [500], 302: [0] * 6, 303: [1] * 4000}
    invalid_rows = [(None, [999] * 6), (400, None), (401, [999, None])]
    rows = [*vectors.items(), *invalid_rows, (1, vectors[1]), (301, [499, 999])]
    vectors_df = with_clashing_columns(table(spark, rows, VECTORS_SCHEMA))

    ApproximationFile.build(vectors_df, str(tmp_path / "index"), bits=3, page_rows=16)
    result_df = ApproximationFile.open(spark, str(tmp_path / "index")).search(
        vectors_df, k=4, skip_own_id=True, block_rows=50
    )
    assert collect_sorted_rows(result_df) == list(
        brute_force(vectors, vectors, 4, skip_own_id=True)
    )


@pytest.mark.parametrize("vectors", [{}, {1: [2], 2: [-3]}])
def test_search_returns_all_vectors_when_k_exceeds_index_size(spark, tmp_path, vectors):
    index = ApproximationFile.build(
        table(spark, vectors.items(), VECTORS_SCHEMA), str(tmp_path / "index")
    )
    result_df = index.search(table(spark, [(1, [5])], VECTORS_SCHEMA), k=5)
    assert collect_sorted_rows(result_df) == list(
        brute_force(vectors, {1: [5]}, 5, skip_own_id=False)
    )


def test_fixed_point_rounds_down_and_rejects_non_finite_values(spark):
    rows = enumerate(
        [[0.5, -0.001, 0.0], [], None, [1.0, None], [math.nan], [1.0, -math.inf]]
    )
    converted_df = table(spark, rows, "id long, vector array<float>").select(
        "id", to_fixed_point(col("vector"), 256)
    )
    assert [vector for _, vector in sorted(converted_df.collect())] == [
        [128, -1, 0],
        [],
        None,
        None,
        None,
        None,
    ]
