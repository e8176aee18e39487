import numpy as np
import pytest
from pyspark.sql import functions as F

from civicgrid.llm import jobs
from civicgrid.llm.language_id import (
    LanguageModel,
    fit_language_model,
    identify_languages,
    filter_identified_languages,
    build_code_matrix,
)
from tests.llm.corpus import table
from tests.support import assert_rows, data_dir, records, rows

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    return jobs.fit_corpus_language_model(
        jobs.read_corpus_table(spark, data_dir("sf0.001"))
    )


def test_holdout_accuracy(spark):
    true_labels = {doc["doc_id"]: doc["lang"] for doc in records("documents")}
    predictions = jobs.document_languages(spark, data_dir()).collect()
    holdout_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert len(predictions) == len(true_labels) and len(holdout_correct) > 150
    assert np.mean(holdout_correct) >= 0.98
    assert all(0 <= row.score <= 1 for row in predictions)
    assert np.mean([row.ambiguous for row in predictions]) < 0.005


def test_model_is_independent_of_holdout_labels_and_row_order(spark, model):
    docs = jobs.read_corpus_table(spark, data_dir("sf0.001")).repartition(3)
    mislabelled = docs.withColumn(
        "lang", F.when(jobs.is_holdout(), "xx").otherwise(F.col("lang"))
    )
    refitted = jobs.fit_corpus_language_model(mislabelled)
    assert refitted.languages == model.languages and np.array_equal(
        refitted.weights, model.weights
    )


def test_handles_edge_cases_and_long_mixed_language_text(spark, model):
    long_text = "the and of with that " * 500 + "der die und nicht für " * 20_000
    docs = [
        (1, None),
        (2, ""),
        (3, " 12 € ½ …"),
        (None, "der und die"),
        (5, long_text),
        (5, long_text),
    ]
    input_df = table(spark, docs)
    actual = identify_languages(input_df, model).selectExpr(
        "doc_id", "lang_pred", "score > 0"
    )
    expected = [(n, "und", False) for n in (1, 2, 3)] + [
        (n, "de", True) for n in (None, 5, 5)
    ]
    assert_rows(actual, expected)
    filtered_df = filter_identified_languages(input_df, model)
    assert filtered_df.columns == input_df.columns
    assert_rows(
        filtered_df.select("doc_id", "score"),
        [(None, "extra"), (5, "extra"), (5, "extra")],
    )


@pytest.mark.parametrize("languages, distance", [(2, 1), (4, 4), (7, 32), (40, 16)])
def test_codewords_meet_minimum_hamming_distance(languages, distance):
    code_matrix = build_code_matrix(languages)
    hamming_distances = (code_matrix[:, None] != code_matrix).sum(axis=2)
    assert hamming_distances[np.triu_indices(languages, 1)].min() >= distance


def test_decode_corrects_bit_error_weights_by_reliability_and_scores_ties_zero():
    code_matrix = build_code_matrix(4)
    model = LanguageModel("abcd", code_matrix, np.full(code_matrix.shape, 1 / 7), None)
    one_bit_error = code_matrix[2] * np.where(np.arange(7) == 3, -3, 3)
    equidistant = code_matrix[1] + code_matrix[3]
    predictions, scores = model.decode(np.array([one_bit_error, equidistant], float))
    assert predictions[0] == 2 and scores[0] > 0.5 and scores[1] == pytest.approx(0)

    biased_reliability = model.reliability.copy()
    biased_reliability[3] = (equidistant != 0) / np.count_nonzero(equidistant)
    assert (
        LanguageModel("abcd", code_matrix, biased_reliability, None).decode(
            equidistant[None]
        )[0]
        == 3
    )


@pytest.mark.parametrize(
    "labels, answer", [([], "und"), ([("abc", "xx"), (None, "yy")], "xx")]
)
def test_handles_fewer_than_two_training_languages(spark, labels, answer):
    trivial_model = fit_language_model(table(spark, labels, LABELLED_SCHEMA))
    docs = table(spark, [(1, "def"), (2, "42")])
    assert_rows(
        identify_languages(docs, trivial_model).select("doc_id", "lang_pred"),
        [(1, answer), (2, "und")],
    )
    assert_rows(
        filter_identified_languages(docs, trivial_model).select("doc_id"), [(1,)]
    )
    assert rows(identify_languages(table(spark, []), trivial_model)) == []
