"""End-to-end CLI tests in which each command reads the previous one's output. The credential is fake test data."""

import pytest
from pyspark.sql.functions import lit

from routecast.llm.cli import main
from tests.llm.support import document, generate_text, table
from tests.support import collect_sorted_rows


@pytest.fixture
def run(spark, tmp_path, set_conf):
    """Return a function that runs a CLI command, replacing ``@`` with the test's temporary directory."""
    set_conf("spark.sql.session.timeZone", "UTC")
    return lambda command: main(
        [arg.replace("@", str(tmp_path)) for arg in command.split()]
    )


def test_commands_process_raw_documents_into_tokens(spark, run, tmp_path):
    text_a = generate_text(1, 30)
    text_b = generate_text(2, 30)
    texts = [
        *[f"Menu\n{text_a}"] * 2,
        f"MENU\n{text_a}",
        f"Menu\n{text_b} a b c pwd=k9x2m4q7",
        "x a b c y a b",
    ]
    table(spark, map(document, range(5), texts)).write.parquet(f"{tmp_path}/0")
    table(spark, [(0, 0)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels")
    run("train-toxicity --documents @/0 --labels @/labels --model @/toxicity")
    run("find-secrets --documents @/0 --output @/found")
    spark.read.parquet(f"{tmp_path}/found").withColumn(
        "is_secret", lit(True)
    ).write.parquet(f"{tmp_path}/labelled")
    run("train-secrets --documents @/0 --findings @/labelled --model @/scanner")

    steps = [
        "drop-toxic --model @/toxicity",
        "drop-copies --index @/index",
        "drop-near-copies --max-distance 2",
        "drop-lines --min-documents 2",
        "drop-passages --words 3 --anchor-words 2",
        "drop-substrings --words 2 --anchor-words 1",
        "redact-secrets --model @/scanner",
        'mix --weights {"web":1} --scale 2 --max-epochs 2',
        "tokenize",
    ]
    for i, step in enumerate(steps):
        run(f"{step} --documents @/{i} --output @/{i + 1}")

    result_df = spark.read.parquet(f"{tmp_path}/{len(steps)}").filter("n_tokens > 0")
    expected = [(1, text_a), (3, f"{text_b} a b c pwd=[SECRET]"), (4, "x y ")]
    assert collect_sorted_rows(result_df.select("doc_id", "text", "epoch")) == [
        (*row, epoch) for row in expected for epoch in (0, 1)
    ]


def test_index_and_search(spark, run, tmp_path):
    table(
        spark, [(1, [1, 0]), (2, [3, -1])], "vec_id long, vector array<long>"
    ).write.parquet(f"{tmp_path}/vectors")
    run("index-vectors --vectors @/vectors --index @/index")
    run("search-vectors --vectors @/vectors --index @/index --k 1 --output @/best")
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/best")) == [
        (1, 1, 2, 3),
        (2, 1, 2, 10),
    ]
