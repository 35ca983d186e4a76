"""Test the predefined corpus queries and the pipeline on the sample tables and on synthetic cases."""

import hashlib
import re

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from platterwatch.llm import __main__ as command_line
from platterwatch.llm import queries
from platterwatch.llm.chat import audit_chats
from platterwatch.llm.workspace import Workspace
from tests.builders import collect_sorted_rows
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    mutate_text,
    normalise_documents,
    generate_text,
)
from tests.llm.test_repeats import brute_force_remove_repeats


@pytest.fixture(scope="module")
def folder(data_root) -> str:
    return f"{data_root}/sf0.01"


def read_column_pairs(folder: str, table_name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{folder}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def formatted_conversations(spark, folder: str):
    return audit_chats(queries.chat_windows(spark, folder))


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.exact_duplicate_groups, queries.EXACT_DUPLICATE_GROUPS_SQL),
        (queries.near_duplicate_components, queries.NEAR_DUPLICATE_COMPONENTS_SQL),
    ],
    ids=["exact", "near"],
)
def test_deduplication_queries_match_reference_sql(spark, folder, query, statement):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{folder}/documents.parquet").create_view("documents")
        assert (
            assert_same_rows(
                query(spark, folder).toArrow(), pa.table(connection.sql(statement))
            )
            > 0
        )


def test_repeated_passages_match_brute_force(spark, folder):
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(removed_spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, removed_spans, retained_bytes in brute_force_remove_repeats(
            read_column_pairs(folder, "documents", "doc_id", "text"), 50
        )
    ]
    assert collect_sorted_rows(queries.repeated_passages(spark, folder)) == expected


@pytest.mark.parametrize(
    ("query", "label", "accuracy"),
    [
        (queries.toxicity_scores, "toxic", 0.93),
        (queries.quality_scores, "quality", 0.97),
    ],
)
def test_classifiers_are_accurate_on_held_out_data_without_label_leakage(
    spark, folder, tmp_path, query, label, accuracy
):
    scored_df = query(spark, folder)
    labelled_df = queries.read_table(spark, folder, "labels").join(scored_df, "doc_id")
    assert (
        labelled_df.where("held_out")
        .selectExpr(f"avg(int(predicted = {label}))")
        .first()[0]
        >= accuracy
    )

    (tmp_path / "documents.parquet").symlink_to(f"{folder}/documents.parquet")
    flipped_labels_df = labelled_df.selectExpr(
        "doc_id", f"if(held_out, 1 - {label}, {label}) AS {label}"
    )
    flipped_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    assert collect_sorted_rows(query(spark, str(tmp_path))) == collect_sorted_rows(
        scored_df
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.benchmark_contamination,
        queries.document_licenses,
        formatted_conversations,
    ],
)
def test_scan_and_chat_plans_have_no_python_udfs_or_cross_joins(
    spark, folder, monkeypatch, capsys, query
):
    write_parquet = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: writer._df.explain() or write_parquet(writer, path),
    )
    query(spark, folder).explain()
    plans = capsys.readouterr().out
    assert "FileScan" in plans and not re.search(
        "Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", plans
    )


def test_each_stage_removes_only_expected_documents(spark, folder):
    text, (_, benchmark_text) = (
        generate_text(1, 200),
        read_column_pairs(folder, "benchmark", "item_id", "text")[0],
    )
    # The insults are synthetic, built from words that the sample labels mark as toxic.
    synthetic_rows = [
        (1, text),
        (2, f"{generate_text(2, 50)} idiot and clown"),
        (3, text),
        (4, mutate_text(text, 1, 2)),
    ]
    rows = [
        *synthetic_rows,
        (5, f"{generate_text(5, 80)} {benchmark_text} {generate_text(6, 80)}"),
        (6, generate_text(7, 100)),
        *EDGE_CASE_DOCUMENTS,
    ]
    docs_df = make_documents_df(spark, rows)
    remaining_ids = {doc_id for doc_id, _ in normalise_documents(rows)}
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    with Workspace(spark, "stages") as workspace:
        for (_, stage), removed_ids in zip(
            filter_stages, [{2}, {3, -5, -(2**63)}, {4}, {5}], strict=True
        ):
            filtered_df, remaining_ids = (
                workspace.store(stage(spark, docs_df, folder)),
                remaining_ids - removed_ids,
            )
            assert filtered_df.dtypes == docs_df.dtypes
            assert {
                doc_id for (doc_id,) in collect_sorted_rows(filtered_df, "doc_id")
            } == remaining_ids
            docs_df = filtered_df
        assert collect_sorted_rows(
            pack_stage(spark, docs_df, folder).where("start = 0"), "doc_id"
        ) == [(doc_id,) for doc_id in sorted(remaining_ids)]


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_handles_empty_input(spark, folder, stage):
    assert stage(spark, make_documents_df(spark, []), folder).isEmpty()


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_handles_invalid_utf8(spark, folder, stage):
    # The malformed text is synthetic.
    docs_df = spark.sql("SELECT 1L AS doc_id, string(X'61FF20C3') AS text")
    assert collect_sorted_rows(stage(spark, docs_df, folder), "doc_id") == [(1,)]


def test_pipeline_packs_most_documents_without_duplicates_or_contamination(
    spark, folder
):
    texts_by_id = dict(read_column_pairs(folder, "documents", "doc_id", "text"))
    benchmark_texts = [
        item for _, item in read_column_pairs(folder, "benchmark", "item_id", "text")
    ]
    packed_texts = [
        texts_by_id[doc_id]
        for (doc_id,) in collect_sorted_rows(
            corpus_pipeline.run(spark, folder).where("start = 0"), "doc_id"
        )
    ]
    assert len(packed_texts) == len(set(packed_texts)) > 0.7 * len(texts_by_id)
    assert not any(item in text for item in benchmark_texts for text in packed_texts)


def test_cli_writes_full_query_result(spark, folder, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda _name: spark)
    for name in ("packed_pieces", "token_file_contents"):
        command_line.main([name, "--tables", folder, "--output", str(tmp_path / name)])
    packed_counts_df = (
        spark.read.parquet(f"{tmp_path}/packed_pieces").groupBy("doc_id").sum("length")
    )
    written_counts = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/token_file_contents"), "doc_id", "n_tokens"
    )
    assert collect_sorted_rows(packed_counts_df) == written_counts and len(
        written_counts
    ) == len(read_column_pairs(folder, "documents", "doc_id"))


def test_workspace_deletes_intermediate_data_and_keeps_result(spark):
    with Workspace(spark, "test") as workspace:
        intermediate_df = workspace.store(spark.range(3))
        result_df = workspace.result(intermediate_df)
    assert result_df.count() == 3
    with pytest.raises(Exception, match="does not exist"):
        intermediate_df.collect()
