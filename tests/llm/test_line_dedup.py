import math
import random
import re
from collections import Counter, defaultdict
from fractions import Fraction

from routecast.llm.line_dedup import (
    TemplateTree,
    drop_recurring_lines,
    find_recurring_templates,
)
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_rows_with_clashing_columns,
    document,
    generate_text,
    table,
    with_clashing_columns,
    tokenize_words,
)
from tests.support import collect_sorted_rows


def brute_force(rows, settings):
    def extract_fields(line):
        masked = [
            "<*>" if re.search("[0-9]", word) else word for word in tokenize_words(line)
        ]
        tokens = (
            masked
            if any(not re.search("[0-9]", word) for word in tokenize_words(line))
            else tokenize_words(line)
        )
        return [
            (len(masked), *masked[: settings.leading_tokens], *indexed_token)
            for indexed_token in enumerate(tokens)
        ]

    def build_template(line):
        supports = [
            field_counts[field] if field_counts[field] >= settings.min_documents else 0
            for field in extract_fields(line)
        ]
        support_level = (
            supports
            and sorted(supports)[
                -math.ceil(Fraction(str(settings.similarity)) * len(supports))
            ]
        )
        return support_level and " ".join(
            field[-1] if 2 * n > support_level else "<*>"
            for field, n in zip(extract_fields(line), supports)
        )

    lines = [(row[:2], line) for row in rows for line in (row[1] or "").split("\n")]
    field_counts = Counter(field for _, line in lines for field in extract_fields(line))
    docs_by_template = defaultdict(set)
    for doc_key, line in lines:
        if build_template(line):
            docs_by_template[build_template(line)].add(doc_key)
    for doc_id, text, *metadata in rows:
        doc_lines = text.split("\n") if text else []
        retained_lines = [
            line
            for line in doc_lines
            if len(docs_by_template[build_template(line) or None])
            < settings.min_documents
        ]
        yield doc_id, text and "\n".join(retained_lines), *metadata, len(
            doc_lines
        ), len(doc_lines) - len(retained_lines)


def test_masks_variable_fields_and_preserves_prose(spark):
    def make_page(n):
        lines = [
            f"Posted by {generate_text(n, 1)} in the forum",
            generate_text(n + 0.5, 30),
            "",
            f"Page {n} of  {2 * n}\r",
            f"{n} {n}",
        ]
        lines += ["Accept all cookies"] * (n % 2) + ["Only one page has this"] * 9 * (
            n == 3
        )
        return document(n, "\n".join(lines))

    pages_df = table(spark, map(make_page, range(12)))
    expected = [
        ("Accept all cookies", 6, 6),
        ("Page <*> of <*>", 12, 12),
        ("Posted by <*> in the forum", 12, 12),
    ]
    assert collect_sorted_rows(find_recurring_templates(pages_df)) == expected
    cleaned_row = drop_recurring_lines(pages_df).filter("doc_id = 3").first()
    assert cleaned_row.text == "\n".join(
        [generate_text(3.5, 30), "", "3 3"] + ["Only one page has this"] * 9
    )
    assert (cleaned_row.n_lines, cleaned_row.n_dropped) == (15, 3)


def test_matches_brute_force_on_random_lines_and_edge_cases(spark):
    rng = random.Random(0)
    settings = TemplateTree(leading_tokens=1, similarity=0.6, min_documents=3)

    def generate_line():
        return " ".join(
            rng.choices([*"abcdefghijklmnop", "x1", "22", "\t"], k=rng.randint(0, 6))
        )

    rows = EDGE_CASE_DOCUMENTS + [
        document(100 + n, "\n".join(generate_line() for _ in range(n % 9)))
        for n in range(100)
    ]
    rows.append(document(300, "a\n" * 20_000 + "the end"))
    expected = list(brute_force(rows, settings))
    cleaned_df = drop_recurring_lines(
        with_clashing_columns(table(spark, rows)), settings
    )
    assert_rows_with_clashing_columns(
        cleaned_df, expected, added=["n_lines", "n_dropped"]
    )
    assert sum(0 < row[-1] < row[-2] for row in expected) > 20


def test_empty_input_returns_no_rows(spark):
    assert drop_recurring_lines(table(spark, [])).collect() == []
