"""Detect and remove benchmark text in training documents by streaming them through a suffix automaton."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, lit, when

from barograph.functions.columns import column
from barograph.llm.batches import (
    Words,
    build_normalisation_table,
    find_true_runs,
    text_udf,
)
from barograph.llm.frames import (
    fold_shards,
    unique_column_name,
    text_bytes,
    with_fields,
)
from barograph.llm.spans import ARROW_SPANS_TYPE, SPANS_TYPE, cut_out
from barograph.llm.suffix_automaton import SuffixAutomaton

# Word characters are ASCII letters, digits and all non-ASCII bytes.
_NORMALISATION_TABLE = build_normalisation_table(
    byte for byte in range(128) if not chr(byte).isalnum()
)

_FINDINGS_FIELDS = ("n_words", "n_hit", "item_ids", "hit_spans")
_FINDINGS_TYPE = f"struct<n_words: bigint, n_hit: bigint, item_ids: array<string>, hit_spans: {SPANS_TYPE}, rest: binary>"
_TEXT_BYTES_PER_BATCH = 4 << 20


@dataclass(frozen=True)
class Benchmark:
    """Benchmark ``items`` (``item_id``, ``text``) and the ``window`` of consecutive words that counts as contamination.

    An automaton needs about 100 times the memory of its text, so one is built per shard of ``shard_bytes``.
    """

    items: DataFrame
    window: int = 10
    shard_bytes: int = 2 << 20

    def __post_init__(self):
        if self.window < 1:
            raise ValueError("A window has at least one word.")


def _compile_benchmark(items: list[Row], window: int) -> tuple[list[bytes], int, tuple]:
    """Return the items' vocabulary, minimum window length and automaton tables as plain data."""
    vocabulary, sequences = {}, []
    for item_id, text in items:
        if words := bytes(text).translate(_NORMALISATION_TABLE).split():
            sequences.append(
                (
                    item_id,
                    [vocabulary.setdefault(word, len(vocabulary)) for word in words],
                )
            )
    min_window = min([window, *(len(tokens) for _, tokens in sequences)])
    return list(vocabulary), min_window, tuple(SuffixAutomaton.of(sequences, window))


def _scan_texts(
    texts: pa.Array, previous_findings: pa.Array, compiled: tuple, window: int
) -> pa.Array:
    """Scan texts against one shard. Return the findings, merged with earlier shards', and the unmatched text."""
    vocabulary, min_window, tables = compiled
    automaton = SuffixAutomaton(*tables)
    words = Words.of(texts, _NORMALISATION_TABLE)
    # Append an out-of-vocabulary sentinel to each text so that runs cannot cross text boundaries.
    token_offsets = words.first_words + np.arange(len(texts) + 1)
    tokens = (
        pc.index_in(words.folded, pa.array(vocabulary, pa.large_binary()))
        .fill_null(-1)
        .to_numpy()
    )
    tokens = np.insert(tokens, words.first_words[1:], -1)
    is_hit = np.zeros(len(tokens), bool)
    item_ids = [set() for _ in range(len(texts))]

    # An out-of-vocabulary word resets the automaton, so runs shorter than the minimum window can be skipped.
    starts, ends = find_true_runs(tokens >= 0)
    starts, ends = (bounds[ends - starts >= min_window] for bounds in (starts, ends))
    text_indices = np.searchsorted(token_offsets, starts, "right") - 1
    for text_idx, start, end in zip(
        text_indices.tolist(), starts.tolist(), ends.tolist()
    ):
        for hit_start, hit_end, matched_ids in automaton.occurrences(
            tokens[start:end].tolist(), window
        ):
            is_hit[start + hit_start : start + hit_end] = True
            item_ids[text_idx] |= matched_ids

    for text_idx in np.flatnonzero(previous_findings.is_valid()).tolist():
        findings = previous_findings[text_idx].as_py()
        item_ids[text_idx].update(findings["item_ids"])
        for span in findings["hit_spans"]:
            hit_start, hit_end = np.searchsorted(
                words.starts, words.text_starts[text_idx] + [span["start"], span["end"]]
            )
            is_hit[hit_start + text_idx : hit_end + text_idx] = True

    starts, ends = find_true_runs(is_hit)
    text_indices = np.searchsorted(token_offsets, starts, "right") - 1
    bounds = (
        np.array(
            [words.starts[starts - text_indices], words.ends[ends - text_indices - 1]]
        )
        - words.text_starts[text_indices]
    )
    span_structs = pa.StructArray.from_arrays(
        list(bounds), type=ARROW_SPANS_TYPE.value_type
    )
    spans = pa.ListArray.from_arrays(
        np.searchsorted(starts, token_offsets), span_structs
    )
    n_hit = np.bincount(text_indices, ends - starts, len(texts)).astype(np.int64)
    sorted_item_ids = pa.array(
        [sorted(matched_ids - {None}) for matched_ids in item_ids],
        pa.list_(pa.string()),
    )
    return pa.StructArray.from_arrays(
        [words.counts, n_hit, sorted_item_ids, spans, cut_out(texts, spans)],
        [*_FINDINGS_FIELDS, "rest"],
    )


def _with_findings(
    documents: DataFrame, benchmark: Benchmark, text_column: str, findings_column: str
) -> DataFrame:
    window = benchmark.window

    def scan_shard(df: DataFrame, items: list[Row]) -> DataFrame:
        compiled = df.sparkSession.sparkContext.broadcast(
            _compile_benchmark(items, window)
        )
        scan_udf = text_udf(
            lambda *batch: _scan_texts(*batch, compiled.value, window),
            _FINDINGS_TYPE,
            _TEXT_BYTES_PER_BATCH,
        )
        return df.withColumn(
            findings_column, scan_udf(text_bytes(text_column), findings_column)
        )

    items = benchmark.items.select(
        col("item_id").cast("string"), text_bytes("text").alias("text")
    )
    unscanned = documents.withColumn(findings_column, lit(None).cast(_FINDINGS_TYPE))
    return fold_shards(unscanned, items, benchmark.shard_bytes, scan_shard)


def find_contamination(
    documents: DataFrame, benchmark: Benchmark, text_column: str = "text"
) -> DataFrame:
    """Annotate each document with its benchmark overlap, without shuffling the documents.

    A word is a hit if it is part of a sequence matching a window of a benchmark item; an item shorter than the
    window must match in full. Matching ignores ASCII case and punctuation. Adds ``n_words``, ``n_hit``,
    ``item_ids`` (sorted strings) and ``hit_spans`` (the byte range of each run of hits).

    Null or empty documents have no words, and null or empty items match nothing. Duplicate documents are scanned
    independently. Items with the same id count as one; an item with a null id produces hits but is not listed.
    """
    findings_column = unique_column_name(documents, "_found")
    return with_fields(
        _with_findings(documents, benchmark, text_column, findings_column),
        col(findings_column),
        _FINDINGS_FIELDS,
    ).drop(findings_column)


def decontaminate(
    documents: DataFrame,
    benchmark: Benchmark,
    max_coverage: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Remove the spans matched by ``find_contamination`` from each document, keeping the input columns.

    A document is dropped if its fraction of matched words exceeds ``max_coverage``. Texts with no hits, including
    null and empty ones, are unchanged.
    """
    findings_column = unique_column_name(documents, "_found")
    n_words, n_hit, cleaned_text = (
        col(findings_column)[field] for field in ("n_words", "n_hit", "rest")
    )
    return (
        _with_findings(documents, benchmark, text_column, findings_column)
        .where(n_hit <= max_coverage * n_words)
        .withColumn(
            text_column,
            when(n_hit == 0, column(text_column)).otherwise(
                cleaned_text.cast("string")
            ),
        )
        .drop(findings_column)
    )
