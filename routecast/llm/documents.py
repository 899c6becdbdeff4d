"""Build document keys, and join results computed on narrow rows back to the full documents."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    min_by,
    regexp_extract_all,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from routecast.operators.joins import MeasuredTable
from routecast.workspace import materialize_to_parquet, unique_name

# A word is a sequence of characters other than ASCII whitespace.
WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITESPACE_CHARS}]+"

# Composite key that identifies a document even when ids are null or duplicated.
DOCUMENT_KEY = ("doc_id", "text_hash")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return coalesce("text", lit(""))


def document_key_columns() -> list[Column]:
    """Return the column expressions that compute the ``DOCUMENT_KEY``."""
    return [
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    ]


def extract_words(text: Column) -> Column:
    """Split a text into an array of words."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def join_on_doc_id(
    documents: DataFrame,
    lookup: DataFrame,
    other_keys: Sequence[str] = (),
    how: str = "left",
) -> DataFrame:
    """Join ``documents`` to a ``lookup`` table with one row per ``doc_id`` and ``other_keys``, null-safe on the id.

    Documents are shuffled only if the lookup table is too large to broadcast and they are not bucketed by ``doc_id``.
    """
    measured_lookup = MeasuredTable.of(lookup)
    # A struct key makes the join null-safe, but Spark can only use bucketing when joining on the plain id column.
    use_plain_id = (
        not measured_lookup.is_small
        and measured_lookup.rows.filter("doc_id IS NULL").isEmpty()
    )
    join_key = col("doc_id") if use_plain_id else struct("doc_id")
    keyed_lookup = replace(
        measured_lookup,
        rows=measured_lookup.rows.withColumn("id", join_key).drop("doc_id"),
    )
    # Salt by input partition, the only thing that distinguishes the rows of a heavily duplicated document.
    return keyed_lookup.joined_to(
        documents.withColumn("id", join_key),
        ["id", *other_keys],
        [spark_partition_id()],
        how,
    ).drop("id")


def join_annotations(
    documents: DataFrame, annotations: DataFrame
) -> tuple[DataFrame, str]:
    """Left-join documents to ``annotations``, which must have at most one row per ``DOCUMENT_KEY``.

    Returns the documents with an added struct column (null for unmatched documents), and that column's name.
    """
    annotation_column = unique_name("note")
    # Wrap the caller's columns in a struct to avoid name collisions with the join columns.
    keyed_documents = documents.select(
        struct("*").alias("row"), *document_key_columns()
    )
    fields = [column for column in annotations.columns if column not in DOCUMENT_KEY]
    lookup = annotations.select(*DOCUMENT_KEY, struct(*fields).alias(annotation_column))
    return (
        join_on_doc_id(keyed_documents, lookup, ["text_hash"]).select(
            "row.*", annotation_column
        ),
        annotation_column,
    )


def select_kept_documents(documents: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return the documents marked ``kept`` in ``keep_flags``, unmodified and deduplicated by ``DOCUMENT_KEY``."""
    flags_by_document = keep_flags.groupBy(*DOCUMENT_KEY).agg(
        F.max("kept").alias("kept"), count("*").alias("rows")
    )
    dropped_or_duplicated = materialize_to_parquet(
        flags_by_document.filter(~col("kept") | (col("rows") > 1)).drop("rows"),
        "exceptions",
    )
    annotated, annotation_column = join_annotations(documents, dropped_or_duplicated)
    unique_documents = annotated.filter(col(annotation_column).isNull()).drop(
        annotation_column
    )
    if dropped_or_duplicated.filter("kept").isEmpty():
        return unique_documents

    duplicates = (
        annotated.filter(col(annotation_column)["kept"])
        .drop(annotation_column)
        .select(struct("*").alias("row"), *document_key_columns())
    )
    return unique_documents.union(
        duplicates.groupBy(*DOCUMENT_KEY)
        .agg(min_by("row", to_json("row")).alias("row"))
        .select("row.*")
    )
