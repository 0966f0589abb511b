import re

import pytest
from pyspark.sql.functions import col

from footfall.llm.copy_groups import drop_duplicates, label_duplicates
from footfall.llm.exact_copies import split_into_chunks, find_exact_duplicate_groups
from footfall.session import session_settings
from tests.llm.made_up import EDGE_CASE_ROWS, row_multiset, generate_text


def test_chunks_round_trip_and_are_stable_under_insertion(spark):
    text = generate_text(1, 5000)
    texts = [text, "Inserted. " + text, "", ".", "\n\n", "\U0001f9ea" * 1000]
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    chunks = [
        row[0] for row in df.select(split_into_chunks(col("text"), 512)).collect()
    ]
    assert ["".join(parts) for parts in chunks] == texts
    assert 40 < len(chunks[0]) < 120 and len(set(chunks[0]) - set(chunks[1])) <= 1


@pytest.mark.parametrize("digest_bits", [1, 64], ids=["digests collide", "usual"])
def test_groups_only_exact_duplicates(corpus, digest_bits):
    texts = [
        "a. b.",
        "A. B.",
        " b.a.",
        "a.a.",
        "a.",
        "a.  b.",
        "É.",
        "é.",
        "éA",
        "éa",
        *(f"t{n}" for n in range(20)),
    ]
    docs_df = corpus(enumerate(texts))
    labelled_df = label_duplicates(
        docs_df,
        find_exact_duplicate_groups(docs_df, chunk_bytes=1, digest_bits=digest_bits),
    )
    dropped_df = labelled_df.filter(~col("kept")).select(
        "doc_id", "keep_id", "group_size"
    )
    assert sorted(dropped_df.collect()) == [(0, 1, 2), (8, 9, 2)]


def test_drop_duplicates_shuffles_text_once_without_broadcast_join(
    spark, corpus, capsys
):
    docs_df = corpus([(1, "a"), (2, "A")])
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        drop_duplicates(docs_df, find_exact_duplicate_groups(docs_df)).explain(
            "formatted"
        )
    assert len(re.findall(r"\) Exchange\nInput .* text#", capsys.readouterr().out)) == 1


def test_handles_edge_case_rows(odd_docs):
    groups_df = find_exact_duplicate_groups(odd_docs)
    labelled_rows = (
        label_duplicates(odd_docs, groups_df)
        .select("doc_id", "keep_id", "group_size", "kept")
        .collect()
    )
    assert len(labelled_rows) == len(EDGE_CASE_ROWS)
    assert row_multiset(
        row for row in labelled_rows if row.group_size > 1
    ) == row_multiset(
        [
            (1, 2, 3, False),
            (2, 2, 3, True),
            (None, 2, 3, False),
            (None, -5, 2, False),
            (-5, -5, 2, True),
        ]
        + [(9, 9, 3, True)] * 3
    )
    deduplicated_df = drop_duplicates(odd_docs, groups_df)
    assert deduplicated_df.columns == odd_docs.columns
    assert row_multiset(EDGE_CASE_ROWS) - row_multiset(
        row[:4] for row in deduplicated_df.collect()
    ) == row_multiset(EDGE_CASE_ROWS[index] for index in (0, 8, 9, 12, 14))
