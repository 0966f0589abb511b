import random
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit
from sentencepiece import SentencePieceProcessor

from footfall.llm.token_counts import (
    PrefixTokenCounter,
    max_chars_within_budget,
    prefix_token_counts,
    count_tokens,
)
from footfall.llm.vocabulary import Vocabulary
from tests.llm.made_up import EDGE_CASE_ROWS

TOKENIZER_MODEL_FILE = "piece_bpe_32k.model"


@pytest.fixture(scope="module")
def library(tokenizer_path):
    return SentencePieceProcessor(model_file=tokenizer_path(TOKENIZER_MODEL_FILE))


def test_prefix_counts_match_sentencepiece(tokenizer_path, library):
    rng = random.Random(10)
    pieces = [
        library.id_to_piece(token_id).replace("▁", " ")
        for token_id in range(len(library))
    ]
    edge_cases = [
        *" ▁\n\t\x00ae=-.*é́\U0001f9ea",
        "   ",
        " " * 17,
        "====",
        "<s>",
        "<unk>",
    ]
    texts = [
        "".join(rng.choices(parts, k=rng.randint(0, 14)))
        for parts in (pieces, edge_cases)
        for _ in range(600)
    ]
    counts = (
        PrefixTokenCounter(Path(tokenizer_path(TOKENIZER_MODEL_FILE)).read_bytes())
        .count(pa.array(texts))
        .to_lists()
        .to_pylist()
    )
    assert counts == [
        [len(library.encode(text[:end])) for end in range(len(text) + 1)]
        for text in texts
    ]


def test_max_chars_within_budget_handles_non_monotonic_counts(spark):
    counts = lit([0, 1, 2, 3, 2, 4])
    columns = [
        *(max_chars_within_budget(counts, budget) for budget in (-1, 0, 2, 9)),
        count_tokens(counts, 3),
        count_tokens(counts, 99),
    ]
    assert spark.range(1).select(*columns).first() == (None, 0, 4, 5, 3, 4)


def test_handles_edge_case_rows(spark, odd_docs, library):
    counts_df = odd_docs.withColumn(
        "counts",
        prefix_token_counts("text", Vocabulary.load(spark, TOKENIZER_MODEL_FILE)),
    )
    rows = counts_df.select(
        "text", count_tokens(col("counts")), max_chars_within_budget(col("counts"), 100)
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    for text, num_tokens, max_chars in rows:
        text = text or ""
        assert (
            num_tokens == len(library.encode(text))
            and len(library.encode(text[:max_chars])) <= 100
        )
        assert (
            max_chars == len(text) or len(library.encode(text[: max_chars + 1])) > 100
        )
