"""Test text profiles against naive hypervector binding and bundling, and prediction accuracy on held-out data."""

import re
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from barograph.llm import jobs
from barograph.llm.language_id import (
    HypervectorConfig,
    TextProfiler,
    fit_prototypes,
    identify_languages,
    keep_known_languages,
)
from barograph.sources.tables import read_table
from tests.llm.corpus import DOCUMENTS_SCHEMA, EDGE_CASE_ROWS, generate_text
from tests.support import assert_same_rows, collect_rows

LABELLED_SCHEMA = f"{DOCUMENTS_SCHEMA}, lang string"

# Syllables for two synthetic languages.
SYLLABLES = {"north": "sk or vald hei ån gr", "south": "la mi ño qui ta be"}


@pytest.fixture
def examples(documents):
    rows = [
        (i, generate_text(i, 40, SYLLABLES[lang]), lang)
        for lang in SYLLABLES
        for i in range(30)
    ]
    return documents(
        [*rows, (1, "unlabelled", None), (2, "42", "digits"), (3, None, "north")],
        LABELLED_SCHEMA,
    )


@pytest.mark.parametrize(
    "text", ["a", "Añ 42 b-B!", generate_text(1, 900, "a b c d e f g h i ж 語")]
)
def test_profile_bundles_bound_and_rotated_letter_vectors(text):
    config = HypervectorConfig(dimensions=256)

    def encode_letter(letter, position):
        return np.roll(
            1
            - 2
            * np.unpackbits(config.letter_vector(letter).view(np.uint8)).astype(int),
            64 * position,
        )

    letters = re.sub(r"[\W\d]+", " ", f" {text.lower()} ")
    trigrams = set(zip(letters, letters[1:], letters[2:]))
    bundle = sum(
        encode_letter(a, 0) * encode_letter(b, 1) * encode_letter(c, 2)
        for a, b, c in trigrams
    )
    assert TextProfiler(config)(text) == pytest.approx(bundle / np.linalg.norm(bundle))


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_dir, sample_rows, tmp_path
):
    ground_truth = {
        doc_id: (text, lang)
        for doc_id, text, lang in sample_rows("documents", "doc_id", "text", "lang")
    }
    predictions = collect_rows(jobs.predicted_languages(spark, sample_dir))
    assert sorted(row[0] for row in predictions) == sorted(ground_truth)
    for doc_id, held_out, predicted, score in predictions:
        assert held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0) and 0 <= score <= 1
        assert (predicted == "und") == (
            not any(map(str.isalpha, ground_truth[doc_id][0]))
        )
    assert (
        np.mean(
            [
                pred == ground_truth[i][1]
                for i, held_out, pred, _ in predictions
                if held_out and pred != "und"
            ]
        )
        > 0.98
    )

    masked_label = expr("if(crc32(string(doc_id)) % 5 = 0, 'wrong', lang)")
    relabelled_df = read_table(spark, sample_dir, "documents").withColumn(
        "lang", masked_label
    )
    relabelled_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(
        jobs.predicted_languages(spark, tmp_path), predictions, tolerance=0
    )


def test_fits_on_sample_and_predicts_from_full_text(examples, documents):
    prototypes = fit_prototypes(examples, examples_per_language=8)
    north_text, south_text = (
        generate_text("new", 30, syllables) for syllables in SYLLABLES.values()
    )
    rows = [
        (1, north_text),
        (2, south_text.upper()),
        (3, "1, " * 200_000 + south_text),
        (4, "skor " * 50_000 + south_text),
        *EDGE_CASE_ROWS[:3],
    ]
    predictions_df = identify_languages(
        documents(rows).withColumn("score", lit("old")), prototypes
    )
    assert prototypes.languages == ("north", "south")
    assert collect_rows(
        predictions_df.selectExpr("lang_pred", "score > 0.4", "score = 0")
    ) == [
        ("north", True, False),
        *[("south", True, False)] * 3,
        *[("und", False, True)] * 3,
    ]


def test_breaks_language_ties_alphabetically(documents):
    tied_df = documents([(1, "same text", "b"), (2, "same text", "a")], LABELLED_SCHEMA)
    assert_same_rows(
        identify_languages(tied_df, fit_prototypes(tied_df)).select(
            "lang_pred", "score"
        ),
        [("a", 1.0)] * 2,
    )


def test_unknown_scripts_and_texts_without_letters_are_rejected(examples, documents):
    docs_df = documents(
        [
            (1, "lamiño quita"),
            (2, generate_text(2, 200, "жи ра до ку")),
            (3, "12 + 3"),
            (4, None),
        ]
    )
    filtered_df = keep_known_languages(docs_df, fit_prototypes(examples))
    assert filtered_df.columns == docs_df.columns and collect_rows(
        filtered_df.select("doc_id")
    ) == [(1,)]

    empty_prototypes = fit_prototypes(examples.limit(0))
    assert collect_rows(
        keep_known_languages(docs_df, empty_prototypes).select("doc_id")
    ) == [(1,), (2,)]
    assert set(
        collect_rows(
            identify_languages(docs_df, empty_prototypes).select("lang_pred", "score")
        )
    ) == {("und", 0.0)}
    assert identify_languages(docs_df.limit(0), empty_prototypes).isEmpty()
