"""Test the licence scan against brute-force containment scores for every document-template pair."""

import re

import pytest

from barograph.llm import jobs
from barograph.llm.license_scan import LicenseScanConfig, scan_licenses
from barograph.llm.license_templates import COMMON_TEMPLATES, Template
from tests.llm.corpus import EDGE_CASE_ROWS, make_near_duplicate, generate_text
from tests.support import assert_same_rows, collect_rows


def extract_shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return set(zip(words, words[1:], words[2:]))


def compute_expected_licenses(text, templates=COMMON_TEMPLATES):
    doc_shingles = extract_shingles(text)
    scores = sorted(
        (
            len(extract_shingles(template.text) & doc_shingles)
            / len(extract_shingles(template.text)),
            template.license,
        )
        for template in templates
    )
    return {name: containment for containment, name in scores if containment >= 0.8}


def test_job_matches_brute_force_without_python_udfs(
    spark, sample_dir, sample_rows, plan_of
):
    licenses_by_doc = {
        doc_id: compute_expected_licenses(text)
        for doc_id, text in sample_rows("documents", "doc_id", "text")
    }
    expected = [
        (doc_id, max(licenses.values(), default=None), ",".join(sorted(licenses)))
        for doc_id, licenses in licenses_by_doc.items()
    ]
    notices_df = jobs.license_notices(spark, sample_dir)
    assert_same_rows(notices_df.select("doc_id", "containment", "licenses"), expected)
    assert any(licenses_by_doc.values()) and not re.search(
        "Python|Arrow|Pandas|RDD|Cartesian|NestedLoop", plan_of(notices_df)
    )


def test_finds_every_template_at_any_offset_and_at_document_boundaries(documents):
    cases = [
        (template, n_before, n_after)
        for template in COMMON_TEMPLATES
        for n_before in range(9)
        for n_after in (0, 11)
    ]
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, n_before)}\n{template.text.upper()}. {generate_text(-doc_id, n_after)}",
        )
        for doc_id, (template, n_before, n_after) in enumerate(cases)
    ]
    matches_df = (
        scan_licenses(documents(rows))
        .where("containment = 1")
        .select("doc_id", "license", "word_no")
    )
    expected = {
        (doc_id, template.license, n_before)
        for doc_id, (template, n_before, _) in enumerate(cases)
    }
    assert set(collect_rows(matches_df)) == expected


@pytest.mark.parametrize(
    "scan", [LicenseScanConfig(), LicenseScanConfig(band_rows=2, broadcast_chars=300)]
)
def test_containment_is_exact_and_ignores_scattered_fragments(documents, scan):
    # Both licences are synthetic.
    templates = [
        Template("first", generate_text("first", 42)),
        Template("second", generate_text("second", 22)),
    ]
    first_text, second_text = (template.text for template in templates)
    texts = [
        f"{generate_text(i, 50)} {make_near_duplicate(first_text, i, i % 5)} {generate_text(-i, 50)}"
        for i in range(30)
    ]
    texts.append(f"{first_text} {generate_text('long', 40_000)} {second_text}")
    expected = [
        (i, *match)
        for i, text in enumerate(texts)
        for match in compute_expected_licenses(text, templates).items()
    ]
    fragmented_row = (
        99,
        f"{first_text[:150]} {generate_text('between', 900)} {first_text[110:]}",
    )
    assert (
        compute_expected_licenses(fragmented_row[1], templates)
        and 12 < len(expected) < 30
    )

    invalid_templates = [Template("short", "two words"), Template("blank", None)]
    matches_df = scan_licenses(
        documents([*enumerate(texts), fragmented_row, (0, texts[0])]),
        templates + invalid_templates,
        scan,
    )
    assert_same_rows(matches_df.select("doc_id", "license", "containment"), expected)


def test_handles_edge_case_rows_and_empty_inputs(documents):
    docs_df = documents(
        [
            *EDGE_CASE_ROWS,
            (None, "All rights reserved"),
            (None, "x. ALL RIGHTS, RESERVED"),
        ]
    )
    assert collect_rows(scan_licenses(docs_df).drop("template_no")) == [
        (None, "all-rights-reserved", 1.0, 0)
    ]
    assert (
        scan_licenses(docs_df.limit(0)).isEmpty()
        and scan_licenses(docs_df, []).isEmpty()
    )


@pytest.mark.parametrize("band_rows", [1, 2])
def test_uses_minimum_band_count_for_target_recall(band_rows):
    config = LicenseScanConfig(band_rows=band_rows)
    band_miss_prob = 1 - config.least_similarity**band_rows
    assert (
        config.least_similarity == 1 / 9
        and band_miss_prob**config.n_bands
        <= 1 - config.recall
        < band_miss_prob ** (config.n_bands - 1)
    )
