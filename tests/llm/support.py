"""Test helpers and synthetic documents, including edge cases."""

import random
import re

from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from routecast.operators.frames import create_small_dataframe
from tests.support import assert_same_rows, collect_sorted_rows

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally, plus two that need escaping.
CLASHING_COLUMNS = "row document text_hash digest kept _salt draw size cut line leaf anchor root first features a.b `c".split()


def tokenize_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, num_words, vocabulary=100_000):
    """Generate text from alphabetic words sampled uniformly from a vocabulary of the given size."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "aeioustnrl")
    return " ".join(
        f"w{rng.randrange(vocabulary)}".translate(digits_to_letters)
        for _ in range(num_words)
    )


def document(doc_id, text, lang="en", source="web"):
    return (doc_id, text, lang, source, None if text is None else len(text))


def table(spark, rows, schema=SCHEMA):
    return create_small_dataframe(spark, rows, StructType.fromDDL(schema)).repartition(
        3
    )


def with_clashing_columns(documents_df):
    return documents_df.select(
        "*", *(lit(name).alias(name) for name in CLASHING_COLUMNS)
    )


def assert_rows_with_clashing_columns(result_df, expected, added=()):
    """Assert the expected rows and column order: document columns, unchanged clashing columns, then ``added``."""
    assert result_df.columns == [
        *StructType.fromDDL(SCHEMA).names,
        *CLASHING_COLUMNS,
        *added,
    ]
    assert_same_rows(
        collect_sorted_rows(result_df),
        [(*row[:5], *CLASHING_COLUMNS, *row[5:]) for row in expected],
    )


def plan_of(frame):
    return frame._jdf.queryExecution().executedPlan().toString()


LONG_TEXT = generate_text("long", 170_000)

EDGE_CASE_DOCUMENTS = [
    document(1, None, None, None),
    document(2, ""),
    document(3, " \t\r\n\x0b\x0c "),
    document(4, "one"),
    document(5, "Ünï cødé  \x00\x1f 😀 ΣΑΣ\r\nline  two\n", "de", "Ünï"),
    document(6, LONG_TEXT),
    document(7, LONG_TEXT[-3000:] + " end"),
    document(8, "x" * 100_000),
    document(-9, generate_text("shared", 80), source=None),
    document(1 << 62, generate_text("shared", 80)),
    document(None, generate_text("shared", 80)),
    document(None, generate_text("nameless", 80), None),
    document(None, None),
    # An exact duplicate row, and one id shared by two different texts.
    *[document(10, generate_text("twice", 80))] * 2,
    document(11, generate_text("first", 200)),
    document(11, generate_text("twice", 60)),
]
