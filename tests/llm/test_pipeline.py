from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, lit, raise_error

import corpus_pipeline
from routecast.workspace import materialize_to_parquet
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    document,
    generate_text,
    table,
    with_clashing_columns,
    tokenize_words,
)
from tests.llm.test_toxicity import CORPUS, LABELS, LABEL_ROWS


def test_each_stage_processes_full_output_of_previous_stage(spark, tmp_path):
    table(spark, CORPUS).write.parquet(str(tmp_path / "documents.parquet"))
    table(spark, LABEL_ROWS, LABELS).write.parquet(str(tmp_path / "labels.parquet"))
    base_text = generate_text("base", 2000, vocabulary=300)
    injected_rows = [
        document(20, f"{base_text} grobnak"),
        document(21, base_text),
        document(22, base_text),
        document(23, f"{base_text} more"),
    ]
    documents_df = with_clashing_columns(
        table(spark, EDGE_CASE_DOCUMENTS + injected_rows)
    )

    input_dtypes = documents_df.dtypes
    stage_rows = [documents_df.collect()]
    for name, stage in corpus_pipeline.STAGES:
        assert documents_df.dtypes == input_dtypes
        documents_df = materialize_to_parquet(
            stage(spark, documents_df, str(tmp_path)), name
        )
        stage_rows.append(documents_df.collect())

    raw, non_toxic, exact_deduped, near_deduped, mixed, encoded = (
        Counter(row.doc_id for row in rows) for rows in stage_rows
    )
    assert raw - non_toxic == {20: 1}
    assert non_toxic - exact_deduped == {21: 1, 1: 1, -9: 1, None: 2, 10: 1}
    assert exact_deduped - near_deduped == {23: 1, 3: 1}
    words_before, words_after = (
        sum(len(tokenize_words(row.text)) for row in rows) for rows in stage_rows[3:5]
    )
    assert (
        abs(words_after - 1.5 * words_before) <= 1
        and max(mixed[doc_id] / near_deduped[doc_id] for doc_id in mixed) == 2
    )
    assert encoded == mixed and documents_df.agg(F.min("round_trips")).first()[0]


def test_cli_handles_empty_dataset(spark, tmp_path, set_conf):
    set_conf("spark.sql.session.timeZone", "UTC")
    table(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    table(spark, [], LABELS).write.parquet(str(tmp_path / "labels.parquet"))
    corpus_pipeline.main([str(tmp_path), str(tmp_path / "tokens")])
    tokens = pq.read_table(tmp_path / "tokens")
    assert len(tokens) == 0 and "token_ids" in tokens.column_names


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    started_stages, failing_stages = [], {"second"}

    def make_append_stage(name):
        def stage(spark, docs, sf_dir):
            started_stages.append(name)
            suffix = (
                raise_error("stopped").cast("string")
                if name in failing_stages
                else lit(name)
            )
            return docs.withColumn("text", concat_ws(" ", "text", suffix))

        return name, stage

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [make_append_stage(name) for name in ("first", "second", "third")],
    )
    table(spark, [document(1, "raw")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    data_dir = str(tmp_path)
    work_dir = str(tmp_path / "work [a b]")
    with pytest.raises(PySparkException, match="stopped"):
        corpus_pipeline.run_pending_stages(spark, data_dir, work_dir)

    failing_stages.clear()
    assert [
        row.text
        for row in corpus_pipeline.run_pending_stages(
            spark, data_dir, work_dir
        ).collect()
    ] == ["raw first second third"]
    assert started_stages == ["first", "second", "second", "third"]
    assert [row.text for row in corpus_pipeline.run(spark, data_dir).collect()] == [
        "raw first second third"
    ]

    table(spark, [document(2, "other")]).write.parquet(
        str(tmp_path / "other" / "documents.parquet")
    )
    with pytest.raises(ValueError, match="holds results for"):
        corpus_pipeline.run_pending_stages(spark, str(tmp_path / "other"), work_dir)


def test_cli_fails_fast_when_output_exists(spark, tmp_path, set_conf, capsys):
    set_conf("spark.sql.session.timeZone", "UTC")
    with pytest.raises(SystemExit):
        corpus_pipeline.main([str(tmp_path / "no dataset"), str(tmp_path)])
    assert "exists already" in capsys.readouterr().err
