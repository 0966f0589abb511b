"""End-to-end tests for the corpus jobs and the pipeline."""

import hashlib
import re
from collections import Counter

import duckdb
import pytest

import corpus_pipeline
from footfall.catalog import get_module_jobs
from footfall.definitions import load_sql_definition
from footfall.llm import jobs
from footfall.llm.corpus import read_conversations, read_documents
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    replace_random_words,
    row_multiset,
    generate_text,
)

JOBS = get_module_jobs(jobs) | {"pipeline": corpus_pipeline.run}

# These chat turns are synthetic test data.
TURNS = [
    (1, 0, "user", "a"),
    (2, 0, "user", "a"),
    (2, 1, "assistant", None),
    (3, None, None, "b"),
    (None, 0, "", ""),
]


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    def write_tables(docs_df, turns=()):
        data_dir = tmp_path_factory.mktemp("tables")
        docs_df.write.parquet(f"{data_dir}/documents.parquet")
        conversations_df = spark.createDataFrame(
            turns, "conv_id long, turn long, role string, text string"
        )
        conversations_df.coalesce(1).write.parquet(f"{data_dir}/conversations.parquet")
        return str(data_dir)

    return write_tables


@pytest.fixture(scope="module")
def data_dirs(spark, store, odd_docs, sample_dir):
    docs_df, turns_df = (
        read(spark, sample_dir("sf0.01"))
        for read in (read_documents, read_conversations)
    )
    return {
        "odd": store(odd_docs, TURNS),
        "empty": store(odd_docs.limit(0)),
        "sample": store(docs_df, turns_df.collect()),
    }


@pytest.mark.parametrize("name", JOBS)
def test_edge_case_and_empty_inputs_produce_same_schema(spark, data_dirs, name):
    edge_case_df, empty_df = (
        JOBS[name](spark, data_dirs[dataset]) for dataset in ("odd", "empty")
    )
    assert edge_case_df.dtypes == empty_df.dtypes and not empty_df.collect()
    id_counts = Counter(row[0] for row in edge_case_df.collect())
    assert id_counts
    if name not in ("formatted_chats", "packed_pieces", "pipeline"):
        assert id_counts == Counter(row[0] for row in EDGE_CASE_ROWS)


@pytest.mark.parametrize("tables", ["sample", "odd"])
@pytest.mark.parametrize("name", ["exact_duplicates", "formatted_chats"])
def test_job_matches_sql_definition(spark, data_dirs, name, tables):
    connection = duckdb.connect()
    for table in ("documents", "conversations"):
        connection.read_parquet(
            f"{data_dirs[tables]}/{table}.parquet/*.parquet"
        ).create_view(table)
    expected = connection.sql(load_sql_definition(name)).fetchall()
    assert row_multiset(JOBS[name](spark, data_dirs[tables]).collect()) == row_multiset(
        expected
    )


def test_secrets_are_sorted_by_start_then_kind_without_python_udf_or_shuffle(
    spark, store, corpus
):
    # This token is a fake test credential.
    secrets_df = jobs.document_secrets(
        spark, store(corpus([(1, "é token=" + "a1" * 12)]))
    )
    spans = "assign:2:32,hex:8:32"
    assert secrets_df.collect() == [
        (1, 1, 0, 1, hashlib.sha256(spans.encode()).hexdigest(), spans)
    ]
    assert not re.search(
        "Python|Arrow|Exchange",
        secrets_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_pipeline_applies_every_stage(spark, store, corpus):
    clean_rows = [
        (
            seed,
            generate_text(seed, 100),
            "aa",
            "hot" if seed < 90 else f"small{seed % 3}",
        )
        for seed in range(120)
    ]
    rows_to_drop = [
        (-1, "1234"),
        (-2, generate_text(100, 100).upper()),
        (-3, replace_random_words(generate_text(101, 100), 1, 1)),
    ]
    docs_df = corpus([*clean_rows, *[(*row, "aa", "small0") for row in rows_to_drop]])
    pieces = corpus_pipeline.run(spark, store(docs_df)).collect()
    tokens_by_doc = {piece.doc_id: piece.doc_tokens for piece in pieces}
    assert {doc_id for doc_id in tokens_by_doc if not 0 <= doc_id < 90} == set(
        range(90, 120)
    )
    assert len(tokens_by_doc) - 30 == pytest.approx((90 * 30) ** 0.5, abs=2)
    assert sum(piece.length for piece in pieces) == sum(tokens_by_doc.values())
