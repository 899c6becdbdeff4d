"""Near-duplicate detection with 64-bit SimHash fingerprints (Charikar, 2002)."""

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, struct

from routecast.llm.components import find_connected_components
from routecast.llm.documents import (
    DOCUMENT_KEY,
    document_key_columns,
    select_kept_documents,
)
from routecast.llm.hamming_balls import find_spanning_edges
from routecast.llm.words import Words, map_in_chunks, concat_ranges
from routecast.operators.joins import salted_join
from routecast.workspace import materialize_to_parquet

SHINGLE_WORDS, MAX_DISTANCE = 4, 4

_HASH_SEED = 42
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash as a signed long: the bitwise majority vote of its shingles' XXH64 hashes.

    ASCII letters are lowercased, every occurrence of a shingle is counted, and ties resolve to 0. A text shorter than
    ``shingle_words`` is a single shingle. Null texts and texts without words have fingerprint 0.
    """
    return map_in_chunks(
        lambda texts: _compute_fingerprints(Words.of(texts), shingle_words),
        text,
        "long",
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns one row per input row: ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in the group
    (null if all its ids are null). Texts without words are linked like any other.
    """
    groups = _assign_groups(documents, shingle_words, max_distance)
    return groups.select(
        "doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group from ``find_near_duplicate_groups``: the one with the smallest id, unchanged."""
    groups = _assign_groups(documents, shingle_words, max_distance)
    return select_kept_documents(
        documents, groups.withColumn("kept", _keep_order_key() == col("first"))
    )


def _assign_groups(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    fingerprint_expr = fingerprint(col("text"), shingle_words).alias("fingerprint")
    fingerprints = materialize_to_parquet(
        documents.select(*document_key_columns(), fingerprint_expr), "fingerprints"
    )
    roots = find_connected_components(
        find_spanning_edges(fingerprints.select("fingerprint"), max_distance)
    ).toDF("fingerprint", "root")

    members = salted_join(fingerprints, roots, ["fingerprint"], row_id=DOCUMENT_KEY)
    members = materialize_to_parquet(
        members.withColumn("root", coalesce("root", "fingerprint")), "members"
    )
    representatives = members.groupBy("root").agg(
        F.min(_keep_order_key()).alias("first")
    )
    return salted_join(members, representatives, ["root"], row_id=DOCUMENT_KEY)


def _keep_order_key() -> Column:
    return struct(isnull("doc_id").alias("has_no_id"), *DOCUMENT_KEY)


def _compute_fingerprints(words: Words, shingle_words: int) -> pa.Array:
    text, offsets = words.single_spaced()
    widths = np.minimum(words.counts(), shingle_words)
    shingle_counts = np.where(widths > 0, words.counts() - widths + 1, 0)
    first_word_indices = concat_ranges(words.first[:-1], shingle_counts)
    starts = offsets[first_word_indices]
    ends = offsets[first_word_indices + np.repeat(widths, shingle_counts)] - 1
    shingles = map(text.lower().__getitem__, map(slice, starts.tolist(), ends.tolist()))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8", len(starts)
    )

    # Deriving bit counts from byte histograms takes 8 passes over the hashes instead of 64.
    histogram_offsets = np.repeat(np.arange(len(shingle_counts)) * 256, shingle_counts)
    bit_counts = [
        np.bincount(
            histogram_offsets + byte, minlength=len(shingle_counts) * 256
        ).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return pa.array(
        np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()
    )
