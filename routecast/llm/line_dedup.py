"""Remove boilerplate lines, including those that differ only in a date, a name or a number.

Lines are parsed like log messages, using a fixed-depth parse tree (He et al., 2017). Tokens containing a digit are
masked. The first level of the tree is the token count, and the next levels are the leading tokens. Within a leaf, a
line's template keeps the tokens that are frequent at their position and replaces the rest with ``<*>``.

Deriving templates from counts, rather than updating them line by line, makes them independent of row order and lets
a heavily skewed leaf be processed in parallel across all tasks.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    element_at,
    exists,
    lit,
    md5,
    posexplode,
    regexp_count,
    regexp_extract,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from routecast.llm.documents import (
    DOCUMENT_KEY,
    WHITESPACE_CHARS,
    WORD_PATTERN,
    document_key_columns,
    text_or_empty,
    join_annotations,
    extract_words,
)
from routecast.operators.joins import join_lookup_table
from routecast.workspace import materialize_to_parquet

WILDCARD_TOKEN = "<*>"


@dataclass(frozen=True)
class TemplateTree:
    """Settings for line parsing and the threshold for recurring templates.

    A line gets a template only if the fraction of its tokens that are frequent in its leaf is at least ``similarity``.
    A line in which every token contains a digit is not masked, as no constant token would remain to identify it.
    """

    leading_tokens: int = 2
    similarity: float = 0.7
    min_documents: int = 5

    def __post_init__(self):
        if (
            self.leading_tokens < 0
            or not 0 < self.similarity <= 1
            or self.min_documents < 2
        ):
            raise ValueError(
                "need leading_tokens >= 0, 0 < similarity <= 1 and min_documents >= 2"
            )


def find_recurring_templates(
    documents: DataFrame, settings: TemplateTree = TemplateTree()
) -> DataFrame:
    """Return each ``template`` found in at least ``min_documents`` documents, with ``n_documents`` and ``n_lines``."""
    return _aggregate_recurring_templates(
        _assign_line_templates(documents, settings), settings
    )


def drop_recurring_lines(
    documents: DataFrame, settings: TemplateTree = TemplateTree()
) -> DataFrame:
    """Remove lines matching ``find_recurring_templates`` and add ``n_lines`` and ``n_dropped`` columns.

    Text is split on line feeds. A recurring line is removed from every document; blank lines, and lines that repeat
    only within one document, are kept. Every row is returned, even if its text ends up empty. Null text stays null
    and, like empty text, has zero lines. Duplicate rows of a document count as one document.
    """
    lines = _assign_line_templates(documents, settings)
    recurring_templates = _aggregate_recurring_templates(lines, settings).select(
        "template"
    )
    dropped_lines = join_lookup_table(
        lines,
        recurring_templates,
        ["template"],
        row_id=[*DOCUMENT_KEY, "line_no"],
        how="semi",
    )
    annotated, annotation_column = join_annotations(
        documents,
        dropped_lines.groupBy(*DOCUMENT_KEY).agg(
            collect_set("line_no").alias("line_nos")
        ),
    )

    dropped_line_nos = coalesce(col(annotation_column)["line_nos"], F.array())
    n_lines = when(text_or_empty() == "", 0).otherwise(size(_split_lines()))
    text = when(size(dropped_line_nos) == 0, col("text")).otherwise(
        array_join(_remove_at_indexes(_split_lines(), dropped_line_nos), "\n")
    )
    counts = {
        "n_lines": n_lines.cast("long"),
        "n_dropped": size(dropped_line_nos).cast("long"),
    }
    return annotated.withColumns({"text": text, **counts}).drop(annotation_column)


def _assign_line_templates(documents: DataFrame, settings: TemplateTree) -> DataFrame:
    """Assign a ``template`` to each candidate line. Most lines are in leaves too small to recur and are pruned."""
    lines = documents.select(*document_key_columns(), "text").select(
        *DOCUMENT_KEY, posexplode(_split_lines()).alias("line_no", "line")
    )
    lines = lines.filter(col("line").rlike(WORD_PATTERN)).withColumn(
        "leaf", _leaf_key(col("line"), settings)
    )
    frequent_leaves = (
        lines.groupBy("leaf")
        .count()
        .filter(col("count") >= settings.min_documents)
        .select("leaf")
    )
    line_key = [*DOCUMENT_KEY, "line_no"]

    parsed = join_lookup_table(
        lines, frequent_leaves, ["leaf"], row_id=line_key, how="semi"
    ).withColumn("words", extract_words(col("line")))
    has_constant = exists("words", lambda word: ~word.rlike("[0-9]"))
    parsed = parsed.withColumn(
        "tokens",
        when(has_constant, _mask_numeric_tokens(col("words"))).otherwise(col("words")),
    )
    parsed = materialize_to_parquet(
        parsed.select(
            *line_key, "leaf", "tokens", _hash_tokens(col("tokens")).alias("shape")
        ),
        "lines",
    )

    templates = _extract_templates(parsed, settings)
    return materialize_to_parquet(
        join_lookup_table(
            parsed.select(*line_key, "shape"),
            templates,
            ["shape"],
            row_id=line_key,
            how="inner",
        ),
        "templates",
    )


def _extract_templates(lines: DataFrame, settings: TemplateTree) -> DataFrame:
    """Return the ``template`` of each ``shape`` (a distinct masked line) that has enough frequent tokens."""
    shapes = lines.groupBy("shape", "leaf", "tokens").agg(count("*").alias("n_lines"))
    shapes = materialize_to_parquet(shapes, "shapes")
    fields = shapes.select(
        "shape", "leaf", "n_lines", posexplode("tokens").alias("position", "token")
    )
    fields = fields.select(
        "shape",
        "n_lines",
        "position",
        xxhash64("leaf", "position", "token").alias("field"),
    )
    frequent_fields = fields.groupBy("field").agg(F.sum("n_lines").alias("support"))
    frequent_fields = frequent_fields.filter(col("support") >= settings.min_documents)

    fields_with_support = join_lookup_table(
        fields, frequent_fields, ["field"], row_id=["shape"]
    ).fillna({"support": 0})
    supports_by_position = sort_array(collect_list(struct("position", "support")))[
        "support"
    ]
    shapes = shapes.join(
        fields_with_support.groupBy("shape").agg(
            supports_by_position.alias("supports")
        ),
        "shape",
    )

    # A template's support is the level that the required fraction of tokens reaches. Tokens far below it are variable.
    n_required = ceil(
        size("tokens") * lit(settings.similarity).cast("decimal(7, 6)")
    ).cast("int")
    shapes = shapes.withColumn(
        "level", element_at(sort_array("supports", asc=False), n_required)
    )
    template = zip_with(
        "tokens",
        "supports",
        lambda token, support: when(2 * support > col("level"), token),
    )
    return shapes.filter("level > 0").select(
        "shape", array_join(template, " ", WILDCARD_TOKEN).alias("template")
    )


def _aggregate_recurring_templates(
    lines: DataFrame, settings: TemplateTree
) -> DataFrame:
    n_documents = count_distinct(struct(*DOCUMENT_KEY)).alias("n_documents")
    template_counts = lines.groupBy("template").agg(
        n_documents, count("*").alias("n_lines")
    )
    return template_counts.filter(col("n_documents") >= settings.min_documents)


def _leaf_key(line: Column, settings: TemplateTree) -> Column:
    prefix = regexp_extract(
        line,
        f"^(?:[{WHITESPACE_CHARS}]*+{WORD_PATTERN}+){{0,{settings.leading_tokens}}}",
        0,
    )
    return xxhash64(
        regexp_count(line, lit(WORD_PATTERN)),
        _mask_numeric_tokens(extract_words(prefix)),
    )


def _mask_numeric_tokens(words: Column) -> Column:
    return transform(
        words, lambda word: when(word.rlike("[0-9]"), WILDCARD_TOKEN).otherwise(word)
    )


def _hash_tokens(tokens: Column) -> Column:
    return unhex(md5(array_join(tokens, " ")))


def _split_lines() -> Column:
    return split(text_or_empty(), "\n")


def _remove_at_indexes(values: Column, indexes: Column) -> Column:
    """Remove the elements at ``indexes`` from ``values``, in time linear in the size of both arrays."""

    def remove_elements(array: Column) -> Column:
        return transform(
            array_except(sequence(lit(0), size(array) - 1), indexes),
            lambda index: array[index],
        )

    # Bind the array to a lambda argument so it is evaluated once rather than for each element.
    return transform(F.array(values), remove_elements)[0]
