from collections import Counter
from statistics import mean

import pytest
from pyspark.sql.functions import array, lit

from footfall.llm.fingerprints import Fingerprinter, fingerprint_to_hex
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    replace_random_words,
    jaccard,
    generate_text,
    shingle_counts,
)


def similarity_errors(spark, fingerprinter, pairs):
    pairs_df = spark.createDataFrame(pairs, "one string, other string")
    df = pairs_df.withColumns(
        {"left": fingerprinter.of("one"), "right": fingerprinter.of("other")}
    )
    return [
        estimate
        - jaccard(
            Counter(set(shingle_counts(left_text))),
            Counter(set(shingle_counts(right_text))),
        )
        for left_text, right_text, estimate in df.select(
            "one", "other", fingerprinter.likeness(df.left, df.right)
        ).collect()
    ]


@pytest.mark.parametrize("bits", [1, 4, 64])
@pytest.mark.parametrize(
    "words", [20, 2000], ids=["most bins empty", "all bins filled"]
)
def test_jaccard_estimate_is_unbiased(spark, bits, words):
    pairs = [
        (
            generate_text(seed, words),
            replace_random_words(generate_text(seed, words), seed, words // 15),
        )
        for seed in range(100)
    ]
    errors = similarity_errors(spark, Fingerprinter(bits=bits), pairs)
    assert abs(mean(errors)) < 0.02
    assert max(map(abs, errors)) < 0.2


def test_short_unrelated_texts_have_low_similarity(spark):
    assert (
        max(
            similarity_errors(
                spark,
                Fingerprinter(),
                [(f"a{seed}", f"b{seed}") for seed in range(300)],
            )
        )
        < 0.08
    )


def test_handles_edge_case_rows(odd_docs):
    rows = (
        odd_docs.withColumn("own", Fingerprinter().of("text"))
        .select("text", fingerprint_to_hex("own"))
        .collect()
    )
    by_text = dict(rows)
    assert len(rows) == len(EDGE_CASE_ROWS) and len(set(rows)) == len(by_text)
    assert {len(fingerprint) for fingerprint in by_text.values()} == {256}
    assert by_text[None] == by_text[""] == by_text[" \n\t "] != by_text["kaki"]


def test_similarity_to_null_is_null(spark):
    similarity = Fingerprinter(16).likeness(
        array(lit(1).cast("long")), lit(None).cast("array<long>")
    )
    assert spark.range(1).select(similarity).first()[0] is None


def test_rejects_bins_that_are_not_word_aligned():
    with pytest.raises(ValueError):
        Fingerprinter(bins=10, bits=3)
