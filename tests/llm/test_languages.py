import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from footfall.llm.jobs import document_languages
from footfall.llm.languages import fit_language_model, filter_by_language_score
from footfall.llm.ragged import lengths_to_offsets
from footfall.llm.viterbi import viterbi_decode
from tests.llm.made_up import EDGE_CASE_ROWS, row_multiset, generate_text


@pytest.fixture(scope="module")
def model(corpus):
    langs = ["aa"] * 40 + ["bb"] * 30 + ["cc"] * 20
    return fit_language_model(
        corpus(
            [
                (seed, generate_text(seed, 100, lang), lang)
                for seed, lang in enumerate(langs)
            ]
        ),
        25,
    )


def identify_languages(spark, model, *texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return [row[0] for row in df.select(model.identify("text")).collect()]


@pytest.mark.parametrize(
    "spread", [1, 2, 9], ids=["all tied", "slow to forget", "usual"]
)
def test_decoded_spans_match_reference_viterbi_score(spread):
    penalty = 12
    offsets = lengths_to_offsets(np.array([0, 1, 700, 0, 3, 128, 300, 0]))
    scores = -np.random.default_rng(spread).integers(
        spread, size=(3, offsets[-1]), dtype=np.int32
    )
    best_score = 0
    for start, end in zip(offsets, offsets[1:]):
        path_scores = np.zeros(3)
        for word_index in range(start, end):
            path_scores = (
                np.maximum(path_scores, path_scores.max() - penalty)
                + scores[:, word_index]
            )
        best_score += path_scores.max()
    first_indices, last_indices, labels = viterbi_decode(scores, offsets, penalty)
    assert [*first_indices, offsets[-1]] == [0, *(last_indices + 1)]
    total = sum(
        scores[label, first : last + 1].sum()
        for first, last, label in zip(first_indices, last_indices, labels)
    )
    assert total - penalty * len(set(first_indices) - set(offsets)) == best_score


def test_splits_mixed_language_text_but_ignores_single_loanword(spark, model):
    parts = [
        "\U0001f9ea " + generate_text(500, 60, "bb"),
        generate_text(501, 20, "aa"),
        generate_text(502, 1, "cc"),
    ]
    text = " ".join(parts)
    loanword_text = (
        f"{generate_text(503, 9, 'bb')} kakitu {generate_text(504, 9, 'bb')}"
    )
    mixed, monolingual = identify_languages(spark, model, text, loanword_text)
    assert [(span.lang, text[span.start : span.end]) for span in mixed.spans] == [
        (lang, part.strip("\U0001f9ea ,."))
        for lang, part in zip(["bb", "aa", "cc"], parts)
    ]
    assert (mixed.lang, mixed.score) == (
        "bb",
        sum(map(str.isalpha, parts[0])) / sum(map(str.isalpha, text)),
    )
    assert (monolingual.lang, monolingual.score, len(monolingual.spans)) == ("bb", 1, 1)


def test_spans_are_independent_of_position_in_batch(model):
    text = " ".join(
        generate_text(seed, 1 + seed % 7, ["aa", "bb"][seed % 2]) for seed in range(300)
    )
    assert (
        model.label(pa.array([text] * 40), 320).to_pylist()
        == model.label(pa.array([text]), 320).to_pylist() * 40
    )


def test_handles_texts_without_letters_or_in_unknown_script(spark, model):
    *no_letters, unknown_script = identify_languages(
        spark, model, None, "", "12 + 3", "́", "日本語"
    )
    assert no_letters == [("und", 0, [])] * 4
    assert unknown_script == ("aa", 0, [(0, 3, "und")])


def test_filter_preserves_edge_case_rows_with_letters(odd_docs, model):
    expected = row_multiset(
        row for row in EDGE_CASE_ROWS if any(map(str.isalpha, row[1] or ""))
    )
    unlabelled_model = fit_language_model(odd_docs.withColumn("lang", lit(None)))
    for fitted_model in (model, unlabelled_model):
        filtered_df = filter_by_language_score(odd_docs, fitted_model)
        assert filtered_df.columns == odd_docs.columns
        assert row_multiset(row[:4] for row in filtered_df.collect()) == expected
    assert (
        identify_languages(odd_docs.sparkSession, unlabelled_model, "kaki")[0].lang
        == "und"
    )


def test_accuracy_on_held_out_documents(spark, sample_dir):
    labels_df = spark.read.parquet(f"{sample_dir('sf0.01')}/documents.parquet")
    predictions_df = document_languages(spark, sample_dir("sf0.01")).filter(
        "held_out AND lang_pred <> 'und'"
    )
    assert (
        predictions_df.join(labels_df, "doc_id")
        .selectExpr("avg(int(lang = lang_pred))")
        .first()[0]
        > 0.97
    )
