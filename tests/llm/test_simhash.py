import random

import pytest
import xxhash

from routecast.llm.components import find_connected_components
from routecast.llm.hamming_balls import find_spanning_edges
from routecast.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_rows_with_clashing_columns,
    document,
    generate_text,
    table,
    with_clashing_columns,
    tokenize_words,
)
from tests.support import assert_same_rows, collect_sorted_rows

BASE = generate_text("base", 600)
NEAR_COPIES = [
    document(100 + n, f"{BASE.title() if n % 2 else BASE} {n}") for n in range(30)
]
CORPUS = (
    EDGE_CASE_DOCUMENTS
    + NEAR_COPIES
    + [document(200 + n, generate_text(n, n)) for n in range(1, 9)]
)


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def simhash(text):
    words = [word.encode().lower() for word in tokenize_words(text)]
    shingles = (
        [b" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    bits_by_position = zip(
        *(f"{xxhash.xxh64_intdigest(shingle, 42):064b}" for shingle in shingles)
    )
    return to_signed_int64(
        int(
            "0"
            + "".join(
                str(int(2 * bits.count("1") > len(bits))) for bits in bits_by_position
            ),
            2,
        )
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components.update(
                dict.fromkeys(merged := components[left] | components[right], merged)
            )
    return {node: min(component) for node, component in components.items()}


def all_pairs_within(fingerprints, radius):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and ((a ^ b) % (1 << 64)).bit_count() <= radius
    ]


@pytest.fixture(scope="module")
def expected_groups():
    """Return each corpus row with its fingerprint and its group's canonical row (lowest id, nulls last)."""
    fingerprints = [simhash(row[1]) for row in CORPUS]
    roots = reference_connected_components(
        fingerprints, all_pairs_within(fingerprints, 4)
    )
    canonical_by_root = {}
    for row, fingerprint in sorted(
        zip(CORPUS, fingerprints),
        key=lambda entry: (entry[0][0] is None, entry[0][0] or 0),
    ):
        canonical_by_root.setdefault(roots[fingerprint], row)
    return [
        (row, fingerprint, canonical_by_root[roots[fingerprint]])
        for row, fingerprint in zip(CORPUS, fingerprints)
    ]


def test_fingerprints_and_groups_match_brute_force(spark, expected_groups):
    groups_df = find_near_duplicate_groups(with_clashing_columns(table(spark, CORPUS)))
    assert_same_rows(
        collect_sorted_rows(groups_df),
        [
            (row[0], fingerprint, canonical[0])
            for row, fingerprint, canonical in expected_groups
        ],
    )
    assert (
        len(
            {
                fingerprint
                for _, fingerprint, canonical in expected_groups
                if canonical[0] == 100
            }
        )
        > 5
    )


def test_keeps_one_row_per_group(spark, expected_groups):
    deduplicated_df = drop_near_duplicates(with_clashing_columns(table(spark, CORPUS)))
    assert_rows_with_clashing_columns(
        deduplicated_df, {canonical for _, _, canonical in expected_groups}
    )


@pytest.mark.parametrize(
    ("radius", "bucket_variants"), [(0, 50), (3, 200_000), (4, 20_000)]
)
def test_spanning_edges_match_all_pairs_components_even_with_split_buckets(
    spark, radius, bucket_variants
):
    rng, fingerprints = random.Random(radius), set()
    for centre, cluster_size in [
        (0, 120),
        ((1 << 64) - 1, 20),
        *((rng.getrandbits(64), 2) for _ in range(60)),
    ]:
        for _ in range(cluster_size):
            fingerprints.add(
                to_signed_int64(
                    centre
                    ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
                )
            )

    fingerprints_df = table(
        spark, zip([*fingerprints, *fingerprints]), "fingerprint long"
    )
    edges = collect_sorted_rows(
        find_spanning_edges(fingerprints_df, radius, bucket_variants)
    )
    pairs = all_pairs_within(fingerprints, radius)
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, pairs)


def test_finds_connected_components_of_long_path_and_large_star_graphs(spark):
    path = random.Random(0).sample(range(-40, 40), 80)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (7000, 7000),
        (8, 9),
        (9, 8),
    ]
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = find_connected_components(
        table(spark, edges, "one long, other long")
    )
    assert collect_sorted_rows(components_df) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(table(spark, [])).count() == 0
