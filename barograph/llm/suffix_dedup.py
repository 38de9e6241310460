"""Exact substring deduplication: use suffix arrays to remove every long byte string that repeats in a corpus.

A full corpus is too large to suffix-sort on one machine. Instead, texts are split into segments so that identical
windows are co-located (see ``segments``), Spark partitions the segments into collections of bounded size, and
tasks sort each collection's suffixes column by column (see ``collection_bwt``). The longest common prefix (LCP)
array and Burrows-Wheeler transform (BWT) identify the unique windows. Only those are emitted, so results never
have to be joined back to a large number of duplicates.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    lag,
    lead,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    when,
)

from barograph.functions.columns import column
from barograph.llm import collection_bwt
from barograph.llm.batches import sizes_to_offsets, find_true_runs, rebatch_by_key
from barograph.llm.frames import (
    find_hot_keys,
    row_key,
    unique_column_name,
    materialise,
    text_bytes,
)
from barograph.llm.segments import MAX_WINDOW_BYTES, split_segments, shared_segments
from barograph.llm.spans import SPANS_TYPE, remove_spans
from barograph.llm.task_files import scratch_folder
from barograph.operators.joins import Lookup
from barograph.operators.reshape import union_all
from barograph.runtime import get_shared_folder

_SYMBOL_BYTES = 32
_COLLECTION_BYTES = 4 << 20
_SPLIT_FACTOR = 10


def _find_repeated_windows(
    rows: collection_bwt.SuffixRows,
    symbols: np.ndarray,
    is_window: np.ndarray,
    window: int,
) -> np.ndarray:
    """Return a mask of the byte positions in ``is_window`` whose window also starts at another marked position.

    Two windows that start ``offset`` bytes before their suffixes are equal if both conditions hold: the suffixes
    share the rest of the window (no LCP value between their rows is shorter), and the preceding symbols (their
    BWT entries) end in the same ``offset`` bytes.
    """
    width = symbols.shape[1]
    is_repeated = np.zeros_like(is_window)
    has_long_lcp = np.append(rows.lcp > window - width, False)
    candidates = np.flatnonzero(has_long_lcp[:-1] | has_long_lcp[1:])
    lcp = rows.lcp[candidates]
    suffix = rows.suffix[candidates].astype(np.int64)
    _, first_idx, inverse_idx = np.unique(
        rows.bwt[candidates], return_index=True, return_inverse=True
    )
    reversed_symbols, ranks = collection_bwt.rank_symbols(
        symbols[suffix[first_idx] - 1, ::-1]
    )
    reversed_lcp = np.append(
        0,
        collection_bwt.common_prefix_lengths(
            reversed_symbols[1:], reversed_symbols[:-1]
        ),
    )
    ranks = ranks[inverse_idx]
    for offset in range(width):
        indices = np.flatnonzero(is_window[suffix * width - offset])
        group_ids = (
            np.cumsum(lcp < window - offset)[indices] << 32
            | np.cumsum(reversed_lcp < offset)[ranks[indices]]
        )
        order = np.argsort(group_ids, kind="stable")
        duplicates = np.flatnonzero(np.diff(group_ids[order]) == 0)
        is_repeated[
            suffix[indices[order[np.append(duplicates, duplicates + 1)]]] * width
            - offset
        ] = True
    return is_repeated


def _find_unique_windows(
    collection: pa.RecordBatch, window: int, scratch_fs: fs.FileSystem
) -> pa.RecordBatch:
    """Return runs of windows that occur only once in a segment collection, with start offsets in the source text."""
    # Align each anchor to a symbol boundary so that identical windows are split into the same symbols.
    width = min(_SYMBOL_BYTES, window // 2)
    left_pads = -collection["anchor"].to_numpy() % width
    aligned = [
        bytes(n) + segment
        for n, segment in zip(left_pads.tolist(), collection["bytes"].to_pylist())
    ]
    sizes = np.array([len(segment) for segment in aligned])
    lengths = -(-sizes // width)
    padded = b"".join(segment + bytes(-len(segment) % width) for segment in aligned)
    symbols = np.frombuffer(padded, np.uint8).reshape(-1, width)

    n_windows = sizes - left_pads - window + 1
    run_lengths = np.column_stack(
        [left_pads, n_windows, lengths * width - left_pads - n_windows]
    )
    is_window = np.repeat(
        np.tile([False, True, False], len(run_lengths)), run_lengths.ravel()
    )
    is_repeated = _find_repeated_windows(
        collection_bwt.build(symbols, lengths, scratch_fs), symbols, is_window, window
    )
    is_repeated |= np.repeat(collection["n_copies"].to_numpy() > 1, lengths * width)
    starts, ends = find_true_runs(is_window & ~is_repeated)

    offsets = sizes_to_offsets(lengths * width)[:-1]
    seg_idx = np.searchsorted(offsets, starts, "right") - 1
    shift = (collection["start"].to_numpy() - offsets - left_pads)[seg_idx]
    return pa.record_batch(
        {
            "key": collection["key"].take(seg_idx),
            "start": starts + shift,
            "n_windows": ends - starts,
        }
    )


def _search(segments: DataFrame, window: int) -> DataFrame:
    """Find runs of unique windows (``key``, ``start``, ``n_windows``). ``segments`` must have no skewed cores."""
    work_folder = get_shared_folder(segments.sparkSession)

    def search_collections(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for collection in rebatch_by_key(batches, "core", _COLLECTION_BYTES // window):
            with scratch_folder(work_folder) as scratch_fs:
                unique_runs = _find_unique_windows(collection, window, scratch_fs)
            yield unique_runs

    by_core = segments.repartition("core").sortWithinPartitions("core")
    return by_core.mapInArrow(
        search_collections,
        "key struct<high: long, low: long>, start long, n_windows long",
    )


def _reduce_core_skew(segments: DataFrame, window: int, core_limit: int) -> DataFrame:
    """Regroup the same windows so that no core has more than ``core_limit`` segments.

    Identical segments of a hot core are deduplicated and their ``n_copies`` summed. While a core still exceeds
    the limit, its segments are split and deduplicated again. In the final pass a core covers an entire window, so
    it has exactly one segment.
    """
    balanced_dfs, widths = [], [window]
    while widths[-1] > 1:
        widths.append(max(widths[-1] // _SPLIT_FACTOR, 1))
    for max_windows in widths:
        hot_cores = Lookup(
            segments.groupBy("core").count().where(col("count") > core_limit), ["core"]
        )
        if hot_cores.table.isEmpty():
            break
        balanced_dfs.append(hot_cores.join(segments, "left_anti", ["key", "start"]))
        hot_segments = hot_cores.join(segments, "left_semi", ["key", "start"])
        splits = (
            split_segments(hot_segments, window, max_windows)
            if max_windows < window
            else hot_segments
        )
        representative = F.min(struct(*splits.drop("n_copies").columns)).alias(
            "example"
        )
        deduped = splits.groupBy(sha2("bytes", 256)).agg(
            representative, F.sum("n_copies").alias("n_copies")
        )
        segments = materialise(deduped.select("example.*", "n_copies"))
    return union_all([*balanced_dfs, segments])


def _compute_covered_spans(
    shared: DataFrame, unique: DataFrame, window: int
) -> DataFrame:
    """For each ``key``, return the maximal byte ``spans`` covered by windows in ``shared`` but not in ``unique``."""

    def to_deltas(windows: DataFrame, sign: int) -> DataFrame:
        return windows.selectExpr(
            "key.*",
            f"stack(2, start, {sign}, start + n_windows, {-sign}) AS (start, step)",
        )

    by_start = Window.partitionBy("key").orderBy("start")
    return (
        union_all(
            [
                to_deltas(
                    shared.withColumn("n_windows", expr("n_windows * n_copies")), 1
                ),
                to_deltas(unique, -1),
            ]
        )
        .groupBy("high", "low", "start")
        .agg(F.sum("step").alias("step"))
        .where("step <> 0")
        .withColumn("key", struct("high", "low"))
        .withColumns(
            {
                "depth": F.sum("step").over(by_start),
                "end": lead("start").over(by_start) + window - 1,
            }
        )
        .where("depth > 0")
        .withColumn("follows_gap", col("start") > lag("end").over(by_start))
        .withColumn("span_no", count_if("follows_gap").over(by_start))
        .groupBy("key", "span_no")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("key")
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )


def _find_repeated_spans(texts: DataFrame, window: int, core_limit: int) -> DataFrame:
    """Return the ``spans`` covered by repeated windows for each ``key`` in ``texts`` that has any."""
    shared = materialise(shared_segments(texts, window))
    return materialise(
        _compute_covered_spans(
            shared,
            _search(_reduce_core_skew(shared, window, core_limit), window),
            window,
        )
    )


def find_repeats(
    documents: DataFrame,
    min_bytes: int = 400,
    core_limit: int = 2048,
    id_column: str = "doc_id",
    text_column: str = "text",
    spans_column: str = "repeated_spans",
) -> DataFrame:
    """Add a column of the maximal byte ranges in each text covered by repeated substrings of ``min_bytes`` bytes.

    A substring is repeated if it also occurs at any other position, in the same text or another. Every occurrence
    is reported, including the first; occurrences may overlap but never cross text boundaries. ``core_limit`` caps
    the number of segments per core sent to a task, and the result is exact regardless of its value.

    Null, empty and short texts have no spans. Ids may be null or duplicated and are used only to distribute
    identical texts across tasks. Duplicate rows count as repeats of each other. Heavily duplicated rows (hot keys)
    contribute just two copies to the search and bypass the join, since their entire text is a repeat.
    """
    if not 2 <= min_bytes <= MAX_WINDOW_BYTES:
        raise ValueError(f"min_bytes must be from 2 to {MAX_WINDOW_BYTES}.")
    key = unique_column_name(documents, "_key")
    tmp_spans = unique_column_name(documents, "_found")
    text = text_bytes(text_column)
    keyed_docs = documents.withColumn(key, row_key(id_column, text_column))
    projection = [col(key).alias("key"), text.alias("text")]
    hot_copies = []
    hot_results = []
    if not (hot_keys := find_hot_keys(keyed_docs, key)).isEmpty():
        hot_docs = keyed_docs.join(hot_keys, key, "left_semi")
        keyed_docs = keyed_docs.join(hot_keys, key, "left_anti")
        full_span = array(struct(lit(0), octet_length(text))).cast(SPANS_TYPE)
        hot_copies = [materialise(hot_docs.select(*projection).distinct())] * 2
        hot_results = [
            hot_docs.withColumn(
                tmp_spans, when(octet_length(text) >= min_bytes, full_span)
            )
        ]
    spans = _find_repeated_spans(
        union_all([keyed_docs.select(*projection), *hot_copies]), min_bytes, core_limit
    )
    return (
        union_all(
            [keyed_docs.join(spans.toDF(key, tmp_spans), key, "left"), *hot_results]
        )
        .withColumn(spans_column, coalesce(tmp_spans, array().cast(SPANS_TYPE)))
        .drop(key, tmp_spans)
    )


def remove_repeats(
    documents: DataFrame,
    min_bytes: int = 400,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove all spans found by ``find_repeats`` from each document's text, preserving the input columns.

    Characters split by a span boundary are removed entirely, and documents left empty or whitespace-only are
    dropped. Texts with no repeats, including null and empty ones, are unchanged.
    """
    spans = unique_column_name(documents, "_spans")
    with_spans = find_repeats(
        documents,
        min_bytes,
        id_column=id_column,
        text_column=text_column,
        spans_column=spans,
    )
    has_no_repeats = size(spans) == 0
    text = column(text_column)
    deduped_text = remove_spans(
        text_bytes(text_column), col(spans), whole_characters=True
    ).cast("string")
    deduped = with_spans.withColumn(
        text_column, when(has_no_repeats, text).otherwise(deduped_text)
    )
    return deduped.where(has_no_repeats | text.rlike(r"\S")).drop(spans)
