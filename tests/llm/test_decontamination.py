"""Test the suffix automaton and decontamination against brute-force n-gram matching."""

import hashlib
import re
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from barograph.llm import jobs
from barograph.llm.decontamination import Benchmark, decontaminate, find_contamination
from barograph.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text
from tests.support import assert_same_rows, collect_rows

ITEMS_SCHEMA = "item_id bigint, text string"


@given(
    st.lists(st.text("abc", max_size=9), max_size=5),
    st.text("abcd", max_size=30),
    st.integers(1, 5),
)
def test_automaton_finds_all_ngrams_and_longest_matches(items, text, window):
    automaton = SuffixAutomaton.of(list(enumerate(items)), window)
    spans = [(start, end) for end in range(1, len(text) + 1) for start in range(end)]
    assert {
        (start, end, item_id)
        for start, end, item_ids in automaton.occurrences(text, window)
        for item_id in item_ids
    } == {
        (start, end, item_id)
        for start, end in spans
        for item_id, item in enumerate(items)
        if end - start == min(window, len(item)) and text[start:end] in item
    }
    for end, (_, length) in enumerate(automaton.longest_matches(text, 99), start=1):
        assert length == max(
            size for size in range(end + 1) if text[end - size : end] in "|".join(items)
        )


def compute_expected_contamination(rows, items, window=10):
    def tokenize(text):
        return tuple(
            re.findall(
                rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
            )
        )

    ngram_index = defaultdict(set)
    for item_id, text in items:
        if words := tokenize(text):
            for start in range(max(len(words) - window, 0) + 1):
                ngram_index[words[start : start + window]].add(item_id)
    ngram_sizes = set(map(len, ngram_index))
    for doc_id, text in rows:
        words = tokenize(text)
        matched_positions = set()
        matched_item_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(words[start : start + size]):
                    matched_positions.update(range(start, start + size))
                    matched_item_ids |= item_ids
        yield doc_id, len(words), len(matched_positions), sorted(
            map(str, matched_item_ids - {None})
        )


def test_job_matches_brute_force_on_sample_data(spark, sample_dir, sample_rows):
    contamination = compute_expected_contamination(
        sample_rows("documents", "doc_id", "text"),
        sample_rows("benchmark", "item_id", "text"),
    )
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, item_ids in contamination
    ]
    leaks_df = jobs.benchmark_leaks(spark, sample_dir)
    assert any(row[-1] for row in expected)
    assert_same_rows(leaks_df, expected)


@pytest.mark.parametrize("shard_bytes", [1 << 20, 400])
def test_handles_short_overlapping_and_edge_case_items_for_any_shard_count(
    table, documents, shard_bytes
):
    words = generate_text("item", 30).split()
    items = [
        (2, " ".join(words)),
        (10, " ".join(words[5:17])),
        (10, "Two, WORDS"),
        (3, "twice"),
        (3, "twice"),
    ]
    items += [(None, "without an id"), (4, None), (5, " ... "), (6, "É")]
    texts = [
        " ".join(words[:9]),
        " ".join(words[9:18]),
        "-".join(words[3:20]),
        "x two_words y two",
        "words",
        "é É",
    ]
    texts.append(f"{generate_text('long', 50_000)} {' '.join(words[20:])}")
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    contamination_df = find_contamination(
        documents(rows), Benchmark(table(ITEMS_SCHEMA, items), shard_bytes=shard_bytes)
    )
    assert_same_rows(
        contamination_df.select("doc_id", "n_words", "n_hit", "item_ids"),
        compute_expected_contamination(rows, items),
    )


def test_removes_matched_spans_and_drops_heavily_contaminated_documents(
    table, documents, plan_of
):
    benchmark = Benchmark(
        table(ITEMS_SCHEMA, [(1, "what is the answer here")]), window=3
    )
    docs_df = documents(
        [
            (1, "Ünder a tree: What is THE answer? Nobody knew."),
            (2, "so is the answer"),
            *EDGE_CASE_ROWS,
        ]
    )
    cleaned_df = decontaminate(docs_df, benchmark)
    assert cleaned_df.columns == docs_df.columns and "Exchange" not in plan_of(
        cleaned_df
    )
    assert_same_rows(
        cleaned_df.select("doc_id", "text"),
        [(1, "Ünder a tree: ? Nobody knew."), *EDGE_CASE_ROWS],
    )
    assert decontaminate(docs_df.limit(0), benchmark).isEmpty()
    assert_same_rows(
        decontaminate(docs_df, Benchmark(table(ITEMS_SCHEMA, []))),
        collect_rows(docs_df),
    )
    assert collect_rows(
        find_contamination(documents([(1, None)]), benchmark).select(
            "n_words", "hit_spans"
        )
    ) == [(0, [])]
