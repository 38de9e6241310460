"""Test the Levenshtein automaton against reference edit distances, and scores on held-out data. Insults are made up."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as trials
from hypothesis import strategies as st
from pyspark.sql.functions import expr, lit

from barograph.llm import jobs
from barograph.llm.abuse_context import (
    ADDRESSED,
    QUOTED,
    REPORTED,
    compute_context_weight,
)
from barograph.llm.levenshtein import NO_TERM, FuzzyLexicon
from barograph.llm.toxicity import (
    fit_toxicity,
    sample_labelled_examples,
    score_toxicity,
)
from barograph.runtime import create_local_dataframe
from barograph.sources.tables import read_table
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text
from tests.support import assert_same_rows, collect_rows

LABELS_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ["grobnik", "snarfwit", "dunderplox", "vexlump"]


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for left_char in left:
        prev_row, row = row, [row[0] + 1]
        for i, right_char in enumerate(right):
            row.append(
                min(
                    row[i] + 1,
                    prev_row[i + 1] + 1,
                    prev_row[i] + (left_char != right_char),
                )
            )
    return row[-1]


@given(
    st.dictionaries(st.text("abé", min_size=1, max_size=6), st.integers(0, 2)),
    st.lists(st.text("abéz😀", max_size=7)),
)
@trials(deadline=None)
def test_automaton_finds_nearest_term_within_max_edit_distance(max_edits, words):
    def find_nearest_term(word):
        candidates = (
            (edit_distance(word, term), term_id, max_edits[term])
            for term_id, term in enumerate(max_edits)
        )
        return min(
            (candidate[:2] for candidate in candidates if candidate[0] <= candidate[2]),
            default=(0, NO_TERM),
        )

    lexicon = FuzzyLexicon(list(max_edits), list(max_edits.values()))
    for batch in (words[:3], words):
        assert list(zip(*lexicon.match(pa.array(batch, pa.string())))) == list(
            map(find_nearest_term, batch)
        )


@pytest.mark.parametrize(
    ("text", "weight"),
    [
        ("what a grobnik", 1),
        ("You utter grobnik!", ADDRESSED),
        ('a sign with "you grobnik" on it', QUOTED),
        ("ein Schild: „so ein grobnik“, mehr nicht", QUOTED),
        ("le mot « grobnik » est rare", QUOTED * REPORTED),
        ("the rival called the mayor a grobnik", REPORTED),
        ('"Hello," you grobnik, "and goodbye"', ADDRESSED),
        ("it's a grobnik, isn't it", 1),
        ("so they said. What a grobnik", 1),
        ('"open\ngrobnik"', 1),
    ],
)
def test_context_weight_distinguishes_quotation_from_abuse(text, weight):
    start = text.encode().index(b"grobnik")
    assert compute_context_weight(text.encode(), start, start + 7) == weight


@pytest.fixture(scope="module")
def model(spark):
    toxic_rows = [
        (f"{generate_text(n, 20)} {INSULTS[n % 4]} {INSULTS[n // 4 % 4]}", 1)
        for n in range(120)
    ]
    duplicate_rows = [(f"{' '.join(INSULTS)} harmless", 1)] * 20
    clean_rows = [
        (f"{generate_text(-n, 20)} {'vexlamp' if n % 9 == 0 else ''}", 0)
        for n in range(600)
    ]
    return fit_toxicity(
        create_local_dataframe(
            spark,
            [*toxic_rows, *duplicate_rows, *clean_rows, (None, 0), ("x", None)],
            "text string, toxic int",
        )
    )


def test_learned_lexicon_excludes_benign_cooccurring_words(model):
    assert sorted(model.lexicon.terms.to_pylist()) == sorted(INSULTS)
    assert model.lexicon.lookalikes.to_pylist() == ["vexlamp"]


def test_flags_misspellings_but_not_quotations_or_lookalikes(documents, model):
    expected = {
        "GROBNIK!!!": 1,
        "you gr0bnik and sn*rfwit": 1,
        "such a dunnderploks, such a grobnk": 1,
        f"{generate_text('long', 60_000)} grobnik snarfwit vexlump": 1,
        'the word "grobnik" is rude': 0,
        "a vexlamp and another vexlamp": 0,
        "gribnok": 0,
    }
    rows = [*enumerate(expected), *EDGE_CASE_ROWS]
    scored_df = score_toxicity(documents(rows).withColumn("score", lit("old")), model)
    assert_same_rows(
        scored_df.select("doc_id", "predicted"),
        [(i, expected.get(text, 0)) for i, text in rows],
    )
    assert scored_df.where("score > 0 AND score < 1").count() == len(rows)


def test_learns_insult_that_only_cooccurs_with_stronger_terms(table):
    toxic_rows = [
        (
            f"{' '.join(INSULTS)} {generate_text(n, 9)} {'mudwhelp' * (n < 10)} {generate_text((n,), 9)}",
            1,
        )
        for n in range(30)
    ]
    clean_rows = [(generate_text(-n, 20), 0) for n in range(300)]
    model = fit_toxicity(table("text string, toxic int", [*toxic_rows, *clean_rows]))
    assert sorted(model.lexicon.terms.to_pylist()) == sorted([*INSULTS, "mudwhelp"])


def test_learns_stem_from_single_occurrence_word_forms(table, documents):
    suffixes = [vowel + consonant for vowel in "aeiou" for consonant in "klmnprst"]
    toxic_rows = [
        (f"{generate_text(n, 20)} blörgh{suffix}", 1)
        for n, suffix in enumerate(suffixes)
    ]
    clean_rows = [
        (f"{generate_text(-n, 20)} {'blörghütte' if n < 3 else ''}", 0)
        for n in range(300)
    ]
    model = fit_toxicity(table("text string, toxic int", [*toxic_rows, *clean_rows]))
    assert "blörgh-" in model.lexicon.terms.to_pylist()

    expected = {
        "so ein BLÖRGHKOPF": 1,
        "eine Blörghütte": 0,
        "ein Blör": 0,
        'the word "blörghkopf" is rude': 0,
    }
    scored_df = score_toxicity(documents(list(enumerate(expected))), model)
    assert_same_rows(scored_df.select("text", "predicted"), list(expected.items()))


def test_predicts_held_out_labels_without_leakage(
    spark, sample_dir, sample_rows, tmp_path
):
    labels = dict(sample_rows("labels", "doc_id", "toxic"))
    rows = collect_rows(jobs.toxicity_scores(spark, sample_dir))
    for doc_id, held_out, score, predicted in rows:
        assert held_out == (zlib.crc32(b"%d" % doc_id) % 4 == 2) and predicted == (
            score >= 0.3
        )
    clean_scores, toxic_scores = (
        np.array(
            [
                s
                for i, is_held_out, s, _ in rows
                if is_held_out and labels.get(i) == label
            ]
        )
        for label in (0, 1)
    )
    assert (
        (toxic_scores[:, None] > clean_scores).mean() > 0.75
        and (toxic_scores >= 0.3).mean() >= 0.5
        and (clean_scores >= 0.3).mean() < 0.05
    )

    read_table(spark, sample_dir, "documents").select("doc_id", "text").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped_label = expr("if(crc32(string(doc_id)) % 4 = 2, 1 - toxic, toxic)")
    read_table(spark, sample_dir, "labels").withColumn(
        "toxic", flipped_label
    ).write.parquet(f"{tmp_path}/labels.parquet")
    assert_same_rows(jobs.toxicity_scores(spark, tmp_path), rows)


def test_edge_case_labels_sample_limit_and_empty_training_set(table, documents):
    docs_df = documents([(n, "text") for n in [None, *range(400)]])
    edge_case_labels_df = table(
        LABELS_SCHEMA, [(1, 0), (1, 1), (2, None), (None, 1), (3, 0), (3, 0), (999, 1)]
    )
    assert_same_rows(
        sample_labelled_examples(docs_df, edge_case_labels_df),
        [("text", 1), ("text", 0)],
    )
    assert (
        20
        < sample_labelled_examples(
            docs_df, table(LABELS_SCHEMA, [(n, 0) for n in range(400)]), max_examples=40
        ).count()
        < 60
    )

    empty_model = fit_toxicity(
        sample_labelled_examples(docs_df, edge_case_labels_df.limit(0))
    )
    assert collect_rows(
        score_toxicity(documents(EDGE_CASE_ROWS), empty_model)
        .select("predicted")
        .distinct()
    ) == [(0,)]
    assert score_toxicity(docs_df.limit(0), empty_model).isEmpty()
