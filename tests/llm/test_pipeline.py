"""Integration tests for the five-stage corpus pipeline, where each stage feeds the next."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import (
    create_documents_df,
    generate_text,
    with_junk_columns,
    write_tables,
)
from tests.support.spark import get_broadcast_plan_lines, collect_rows
from tidegate.llm import pieces, queries
from tidegate.llm.queries import default_piece_model_path
from tidegate.llm.tables import read_table
from tidegate.storage import materialize, store


def test_chained_stages_produce_expected_output(spark, tmp_path):
    clean_texts = {n: generate_text(n, 200) for n in range(10)} | {
        10: generate_text(10, 50_000)
    }
    benchmark_text = generate_text(99, 30)
    # The low-quality texts and the password are synthetic.
    texts = clean_texts | {
        20: None,
        21: "",
        22: generate_text(22).upper(),
        30: clean_texts[1],
        31: f"{clean_texts[2]} One more sentence.",
        40: f"{generate_text(40)} {benchmark_text.replace(benchmark_text.split()[9], 'changed')}",
        50: f"{generate_text(50)} password%3Dmade-up-42",
    }
    rows = [
        (n, text, "en" if n else None, None, len(text or ""))
        for n, text in texts.items()
    ]
    data_dir = write_tables(
        tmp_path, documents=[*rows, rows[3]], benchmark=[(1, benchmark_text)]
    )

    docs_df = with_junk_columns(
        read_table(spark, data_dir, "documents"), "kept", "class_id", "spans"
    )
    input_columns, ids_by_stage = docs_df.columns, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_columns
        docs_df = store(stage(spark, docs_df, data_dir), f"{data_dir}/{name}")
        ids_by_stage.append(
            sorted(row["doc_id"] for row in docs_df.select("doc_id").collect())
        )
    assert ids_by_stage[0] == sorted([*clean_texts, 3, 30, 31, 40, 50])
    assert ids_by_stage[1:] == [[*clean_texts, 40, 50], *[[*clean_texts, 50]] * 3]

    expected = clean_texts | {50: f"{generate_text(50)} [REDACTED]"}
    decoded_rows = collect_rows(
        pieces.decode(docs_df, default_piece_model_path()), "doc_id", "text", "n_chars"
    )
    assert decoded_rows == {(n, text, len(text)): 1 for n, text in expected.items()}


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_edge_case_rows(spark, tmp_path, name):
    documents = [
        (0, None),
        (1, ""),
        (2, generate_text(2, 80_000)),
        *[(3, generate_text(3))] * 2,
        (None, generate_text(4)),
    ]
    rows = [(*document, None, None, None) for document in documents]
    data_dir = write_tables(
        tmp_path, documents=rows, benchmark=[(None, None), (1, generate_text(9))]
    )
    docs_df = with_junk_columns(
        read_table(spark, data_dir, "documents"), "id", "words", "fit", "seed", "_0"
    )
    stage = dict(corpus_pipeline.STAGES)[name]
    dropped_rows = {"quality_rules": [(0,), (1,)], "near_duplicates": [(3,)]}.get(
        name, []
    )
    result_df = stage(spark, docs_df, data_dir)
    assert collect_rows(result_df, "doc_id") == collect_rows(
        docs_df, "doc_id"
    ) - Counter(dropped_rows)
    assert result_df.columns == docs_df.columns or name == "sentencepiece"


def test_queries_tolerate_invalid_utf8(spark, tmp_path):
    rows = [
        (n, f"{generate_text(n)} @ {generate_text(100 + n)}", "en", "web", 0)
        for n in range(1, 7)
    ]
    labels = [(n, n % 2, n // 6) for n in range(1, 7)]
    data_dir = write_tables(
        tmp_path, documents=rows, labels=labels, benchmark=[(1, generate_text(9))]
    )
    # The invalid byte and the password are synthetic.
    invalid_utf8 = F.lit(b"\xff password=made-up-42").cast("string")
    docs_df = read_table(spark, data_dir, "documents")
    corrupt_df = docs_df.withColumn("text", F.replace("text", F.lit("@"), invalid_utf8))
    materialize(corrupt_df, "damaged").write.parquet(
        f"{data_dir}/documents.parquet", mode="overwrite"
    )

    text_queries = [
        queries.benchmark_contamination,
        queries.document_licenses,
        queries.document_secrets,
        queries.document_tokens,
        queries.document_grades,
        queries.quality_verdicts,
        queries.document_personal_data,
        queries.simhash_classes,
    ]
    assert [len(query(spark, data_dir).collect()) for query in text_queries] == [
        6
    ] * len(text_queries)
    decoded_df = pieces.decode(
        corpus_pipeline.run(spark, data_dir), default_piece_model_path()
    )
    expected = {(n, text.replace("@", "\ufffd [REDACTED]")) for n, text, *_ in rows}
    assert set(collect_rows(decoded_df, "doc_id", "text")) == expected


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_tables(tmp_path))
    assert result_df.columns[:4] == ["doc_id", "ids", "n_tokens", "round_trip"]
    assert result_df.count() == 0


def test_deduplication_does_not_broadcast_search_paths(spark, stored_plans):
    texts = [generate_text(n // 2) + " More." * (n % 2) for n in range(200)]
    deduplicated_df = corpus_pipeline.deduplicate(
        spark, create_documents_df(spark, texts), ""
    )
    assert collect_rows(deduplicated_df, "doc_id") == {
        (n,): 1 for n in range(0, 200, 2)
    }
    generate_nodes = [
        line
        for line in get_broadcast_plan_lines(stored_plans)
        if line.startswith("Generate")
    ]
    assert [line for line in generate_nodes if "path#" in line] == []
