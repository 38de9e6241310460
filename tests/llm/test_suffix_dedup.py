"""Test the column-wise BWT against a naive suffix sort, and substring deduplication against sliding-window counts."""

import hashlib
import os
import random
import re
from collections import Counter
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as trials
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from barograph.llm import collection_bwt, jobs, suffix_dedup
from barograph.llm.frames import row_key, text_bytes
from barograph.llm.segments import shared_segments
from barograph.llm.suffix_dedup import find_repeats, remove_repeats
from barograph.llm.task_files import resolve_filesystem, scratch_folder
from barograph.runtime import get_shared_folder
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    make_near_duplicate,
    generate_text,
)
from tests.support import assert_same_rows, collect_rows

SYMBOLS = st.sampled_from([b"\0\0", b"\0a", b"a\0", b"aa", b"a\xff", b"\xffa"])


@given(
    st.lists(st.lists(SYMBOLS, min_size=1, max_size=9), min_size=1, max_size=7),
    st.sampled_from([1, 4, 1000]),
)
@trials(deadline=None, max_examples=150)
def test_bwt_matches_naive_suffix_sort(tmp_path_factory, strings, block_rows):
    flat_symbols = [symbol for string in strings for symbol in string]
    symbol_ranks = {
        symbol: rank for rank, symbol in enumerate(sorted(set(flat_symbols)), start=1)
    }
    offsets = np.cumsum([0, *map(len, strings)])
    expected = sorted(
        (
            b"".join(string[pos:]),
            string_id,
            offsets[string_id] + pos,
            symbol_ranks[string[pos - 1]] if pos else 0,
        )
        for string_id, string in enumerate(strings)
        for pos in range(len(string) + 1)
    )
    symbols = np.frombuffer(b"".join(flat_symbols), np.uint8).reshape(-1, 2)
    with scratch_folder(str(tmp_path_factory.getbasetemp())) as files:
        with patch.object(collection_bwt, "_BLOCK_ROWS", block_rows):
            rows = collection_bwt.build(symbols, np.diff(offsets), files)
    suffixes, _, starts, bwt = zip(*expected)
    assert (tuple(rows.suffix), tuple(rows.bwt)) == (starts, bwt)
    assert list(rows.lcp) == [
        0,
        *(len(os.path.commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])),
    ]


def compute_expected_spans(texts, window):
    texts = [(text or "").encode() for text in texts]
    counts = Counter(
        hash(text[pos : pos + window])
        for text in texts
        for pos in range(len(text) - window + 1)
    )
    for text in texts:
        repeat_mask = bytearray(len(text))
        for pos in range(len(text) - window + 1):
            if counts[hash(text[pos : pos + window])] > 1:
                repeat_mask[pos : pos + window] = b"x" * window
        yield [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"x+", repeat_mask)
        ]


def assert_finds_repeats(documents, rows, window, **options):
    actual_df = find_repeats(documents(rows), window, **options).select(
        "doc_id", "text", "repeated_spans"
    )
    assert_same_rows(
        actual_df,
        [
            (*row, spans)
            for row, spans in zip(
                rows, compute_expected_spans([r[1] for r in rows], window)
            )
        ],
    )


def test_job_matches_brute_force_on_sample_data(spark, sample_dir, sample_rows):
    rows = sample_rows("documents", "doc_id", "text")
    expected = []
    for (doc_id, text), spans in zip(
        rows, compute_expected_spans([text for _, text in rows], 400)
    ):
        cleaned = bytearray(original := (text or "").encode())
        for span in reversed(spans):
            del cleaned[span["start"] : span["end"]]
        expected.append(
            (
                doc_id,
                len(original),
                len(original) - len(cleaned),
                len(spans),
                hashlib.sha256(cleaned).hexdigest(),
            )
        )
    assert_same_rows(jobs.repeated_substrings(spark, sample_dir), expected)
    assert not list(
        Path(resolve_filesystem(get_shared_folder(spark))[1]).glob("scratch-*")
    )


def test_find_repeats_handles_boundaries_overlaps_and_long_texts(documents):
    exact_text, short_text, split_text = (
        generate_text(seed, 200, "a b c d")[:size]
        for seed, size in enumerate([400, 399, 400])
    )
    long_text = generate_text("long", 30_000)
    texts = [
        f"<{exact_text}>",
        f"[{exact_text}]",
        f"<{short_text}>",
        f"[{short_text}]",
        split_text,
        split_text[:200],
        split_text[200:],
    ]
    texts += [
        "z" * 400,
        "y" * 401,
        "xé" * 700,
        long_text + "|" + long_text[70_000:70_500],
        make_near_duplicate(long_text[:150_000], 1, 40),
    ]
    assert_finds_repeats(
        documents,
        [*enumerate(texts), *EDGE_CASE_ROWS, *[(None, generate_text("twice", 90))] * 2],
        400,
    )


@pytest.mark.parametrize(("window", "core_limit"), [(2, 5000), (13, 5000), (70, 3)])
def test_small_alphabet_texts_match_brute_force(documents, window, core_limit):
    rng = random.Random(window)
    blocks = ["".join(rng.choices("ab\0é", k=rng.randint(1, window))) for _ in range(9)]
    texts = ["".join(rng.choices(blocks, k=rng.randint(0, 12))) for _ in range(40)]
    assert_finds_repeats(
        documents, [*enumerate(texts), *EDGE_CASE_ROWS], window, core_limit=core_limit
    )


def test_passage_shared_by_all_documents_does_not_cause_skew(documents, monkeypatch):
    line = generate_text("line", 25)
    passage = generate_text("passage", 120)
    original_search = suffix_dedup._search
    max_group_sizes = []

    def search_spy(segments, window):
        max_group_sizes.append(
            segments.groupBy("core").count().agg(F.max("count")).first()[0]
        )
        return original_search(segments, window)

    monkeypatch.setattr(suffix_dedup, "_search", search_spy)
    texts = [
        f"{generate_text(n % 50, 40)} {line} {generate_text(-n, 40)} {make_near_duplicate(passage, n)}"
        for n in range(60)
    ] + [passage] * 30
    assert_finds_repeats(documents, list(enumerate(texts)), 400, core_limit=8)
    assert 1 < max(max_group_sizes) <= 8


def test_heavily_duplicated_row_is_searched_only_twice(
    documents, settings, monkeypatch
):
    duplicate_text = generate_text("copied", 120)
    original_shared_segments = suffix_dedup.shared_segments
    searched_counts = []

    def shared_segments_spy(texts, window):
        searched_counts.append(
            texts.where(col("text") == duplicate_text.encode()).count()
        )
        return original_shared_segments(texts, window)

    monkeypatch.setattr(suffix_dedup, "shared_segments", shared_segments_spy)
    rows = [(None, duplicate_text), (7, "short"), (None, None)] * 40 + [
        (8, f"{generate_text(8, 90)} {duplicate_text[:450]}"),
        *EDGE_CASE_ROWS,
    ]
    with settings({"spark.barograph.rowsPerSalt": "10"}):
        assert_finds_repeats(documents, rows, 400)
    assert searched_counts == [2]


def test_periodic_text_produces_few_segments(documents):
    rows = [
        (1, "z" * 90_000),
        (2, f"{generate_text(1, 70)} {'spam ham ' * 9000}{generate_text(2, 70)}"),
    ]
    texts_df = documents(rows).select(
        row_key("doc_id", "text").alias("key"), text_bytes("text").alias("text")
    )
    assert shared_segments(texts_df, 400).count() < 9
    assert_finds_repeats(documents, rows, 400)


def test_remove_repeats_preserves_columns_and_utf8_boundaries(documents, table):
    passage = generate_text("passage", 9, "a b c")
    rows = [
        (1, f"aé{passage}é!"),
        (2, f"bĩ{passage}è?"),
        (3, f" {passage}"),
        (4, None),
        (5, ""),
        (6, "clean"),
    ]
    cleaned_df = remove_repeats(documents(rows), len(passage))
    assert cleaned_df.columns == documents(rows).columns
    assert_same_rows(
        cleaned_df.select("doc_id", "text"), [(1, "a!"), (2, "b?"), *rows[3:]]
    )
    assert collect_rows(remove_repeats(table(DOCUMENTS_SCHEMA, []))) == []
