"""Split texts into overlapping segments so that identical byte windows can be shuffled to the same task.

Each window has an *anchor*, its minimizer: the short substring with the smallest hash, leftmost on ties. The
anchor depends only on the window's content, so identical windows have the same anchor at the same offset. A
*segment* is a run of windows that share one anchor occurrence, and its ``core`` is a hash of bytes common to all
of them. Each window belongs to exactly one segment, and identical windows belong to segments with the same core.

Text that repeats with a short period would produce one segment per period, so consecutive identical segments are
run-length encoded as the first segment plus a count, ``n_copies``.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    least,
    lit,
    octet_length,
    sequence,
    struct,
    substring,
    xxhash64,
)

from barograph.llm.batches import distinct, sizes_to_offsets, iter_text_slices

# A window's minimum hash and its position are packed into 32 bits, 16 bits each.
_TILE_BYTES = 1 << 16
MAX_WINDOW_BYTES = _TILE_BYTES // 4

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SLICE_BYTES = 4 << 20
_SEGMENTS_PER_BATCH = 8192
_SEGMENT_SCHEMA = (
    "core long, key struct<high: long, low: long>, "
    "start long, n_windows long, n_copies long, anchor long, bytes binary"
)


class _SegmentBatch(NamedTuple):
    """Segments for a batch of texts, which are concatenated in ``joined``."""

    joined: bytes
    text_starts: np.ndarray
    text_nos: np.ndarray
    starts: np.ndarray
    n_windows: np.ndarray
    anchors: np.ndarray
    n_copies: np.ndarray


def _anchor_bytes(window: int) -> int:
    """Return the anchor length: a power of two near ``window / 6``, balancing selectivity against segment length."""
    return 1 << (max(window // 6, 1).bit_length() - 1)


def _pick_anchors(tile: np.ndarray, window: int) -> np.ndarray:
    """Return the anchor position for each window in a tile."""
    hashes = (tile + np.uint32(1)) * _HASH_MULTIPLIER
    length = 1
    while length < _anchor_bytes(window):
        hashes = (
            hashes[:-length] * (_HASH_MULTIPLIER + np.uint32(2 * length))
            + hashes[length:]
        )
        length = 2 * length
    minima = hashes & np.uint32(0xFFFF0000) | np.arange(len(hashes), dtype=np.uint32)
    n_candidates, n_seen = window - length + 1, 1
    while n_seen < n_candidates:
        step = min(n_seen, n_candidates - n_seen)
        minima = np.minimum(minima[:-step], minima[step:])
        n_seen = n_seen + step
    return minima.astype(np.uint16)


def _drop_consecutive_duplicates(
    buffer: bytes, starts: np.ndarray, n_windows: np.ndarray, window: int
) -> np.ndarray:
    """Return the indices of segments that do not duplicate the immediately preceding segment in the same text."""
    indices = (
        np.flatnonzero((np.diff(starts) == n_windows[1:]) & (np.diff(n_windows) == 0))
        + 1
    )
    bounds = zip(
        starts[indices - 1].tolist(),
        starts[indices].tolist(),
        (n_windows[indices] + window - 1).tolist(),
    )
    is_duplicate = [
        buffer[prev : prev + size] == buffer[start : start + size]
        for prev, start, size in bounds
    ]
    return np.delete(np.arange(len(starts)), indices[np.array(is_duplicate, bool)])


def _segment_texts(texts: pa.Array, window: int) -> _SegmentBatch:
    """Split texts into segments. Each text must be at least ``window`` bytes long."""
    parts = texts.to_pylist()
    buffer = b"".join(parts)
    text_starts = sizes_to_offsets([len(part) for part in parts])
    data = np.frombuffer(buffer, np.uint8)
    run_starts = []
    anchors = []
    for offset in range(0, len(data) - window + 1, _TILE_BYTES - window + 1):
        tile_anchors = _pick_anchors(data[offset : offset + _TILE_BYTES], window)
        tile_run_starts = np.append(
            0, np.flatnonzero(tile_anchors[1:] != tile_anchors[:-1]) + 1
        )
        run_starts.append(tile_run_starts + offset)
        anchors.append(tile_anchors[tile_run_starts].astype(np.int64) + offset)
    run_starts = np.concatenate(run_starts)
    anchors = np.concatenate(anchors)

    # Split off and discard windows that cross into the next text.
    window_ends = text_starts[1:] - window + 1
    bounds = distinct(
        np.concatenate(
            [run_starts[np.diff(anchors, prepend=-1) != 0], text_starts, window_ends]
        )
    )
    text_idx = np.searchsorted(text_starts, bounds[:-1], "right") - 1
    is_valid = bounds[:-1] < window_ends[text_idx]
    text_idx = text_idx[is_valid]
    starts = bounds[:-1][is_valid]
    n_windows = np.diff(bounds)[is_valid]
    anchors = anchors[np.searchsorted(run_starts, starts, "right") - 1]
    idx = _drop_consecutive_duplicates(buffer, starts, n_windows, window)
    n_copies = np.diff(idx, append=len(starts))
    return _SegmentBatch(
        buffer,
        text_starts,
        text_idx[idx],
        starts[idx],
        n_windows[idx],
        anchors[idx],
        n_copies,
    )


def _segment_batches(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[tuple[pa.RecordBatch, _SegmentBatch]]:
    for batch in batches:
        for part in iter_text_slices(batch["text"], _SLICE_BYTES):
            yield batch[part], _segment_texts(batch["text"][part], window)


def _hash_cores(buffer: bytes, anchors: np.ndarray, window: int) -> np.ndarray:
    length = _anchor_bytes(window)
    hashes = [
        xxhash.xxh3_64_intdigest(buffer[anchor : anchor + length])
        for anchor in anchors.tolist()
    ]
    return np.array(hashes, np.uint64).view(np.int64)


def _find_unique_segments(texts: DataFrame, window: int) -> DataFrame:
    """For each ``key``, return the start offsets and total window count of segments whose core occurs only once."""

    def extract_cores(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, segs in _segment_batches(batches, window):
            high, low = batch["key"].take(segs.text_nos).flatten()
            core = _hash_cores(segs.joined, segs.anchors, window)
            start = segs.starts - segs.text_starts[segs.text_nos]
            location = {"high": high, "low": low, "start": start, "n": segs.n_windows}
            yield pa.record_batch({"core": core, "n_copies": segs.n_copies, **location})

    # A unique core has a single location, so min() recovers it without collecting the locations of frequent cores.
    return (
        texts.mapInArrow(
            extract_cores,
            "core long, n_copies long, high long, low long, start long, n long",
        )
        .groupBy("core")
        .agg(
            F.sum("n_copies").alias("n_places"),
            *(F.min(name).alias(name) for name in ("high", "low", "start", "n"))
        )
        .where("n_places = 1")
        .select(struct("high", "low").alias("key"), "start", "n")
        .repartition("key")
        .groupBy("key")
        .agg(
            collect_list("start").alias("lone_starts"),
            F.sum("n").alias("n_lone_windows"),
        )
    )


def shared_segments(texts: DataFrame, window: int) -> DataFrame:
    """Return the segments of ``texts`` (``key``, binary ``text``) whose core occurs more than once.

    Only these segments can contain a repeated window. Each row has ``core``, ``key``, the segment's ``start`` in
    its text, ``n_windows``, ``n_copies``, the ``anchor`` offset relative to ``start``, and the segment's ``bytes``.
    """

    def extract_shared_segments(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, segs in _segment_batches(batches, window):
            unique_by_text = batch["lone_starts"]
            n_unique = unique_by_text.value_lengths().fill_null(0).to_numpy()
            unique_starts = unique_by_text.flatten().to_numpy() + np.repeat(
                segs.text_starts[:-1], n_unique
            )
            shared_idx = np.delete(
                np.arange(len(segs.starts)), np.searchsorted(segs.starts, unique_starts)
            )
            for offset in range(0, len(shared_idx), _SEGMENTS_PER_BATCH):
                indices = shared_idx[offset : offset + _SEGMENTS_PER_BATCH]
                starts = segs.starts[indices]
                text_idx = segs.text_nos[indices]
                anchors = segs.anchors[indices]
                bounds = zip(
                    starts.tolist(),
                    (starts + segs.n_windows[indices] + window - 1).tolist(),
                )
                yield pa.record_batch(
                    {
                        "core": _hash_cores(segs.joined, anchors, window),
                        "key": batch["key"].take(text_idx),
                        "start": starts - segs.text_starts[text_idx],
                        "n_windows": segs.n_windows[indices],
                        "n_copies": segs.n_copies[indices],
                        "anchor": anchors - starts,
                        "bytes": pa.array(
                            [segs.joined[start:end] for start, end in bounds],
                            pa.binary(),
                        ),
                    }
                )

    n_windows = octet_length("text") - window + 1
    texts = texts.where(n_windows > 0)
    return (
        texts.join(_find_unique_segments(texts, window), "key", "left")
        .where(coalesce("n_lone_windows", lit(0)) < n_windows)
        .mapInArrow(extract_shared_segments, _SEGMENT_SCHEMA)
    )


def split_segments(segments: DataFrame, window: int, max_windows: int) -> DataFrame:
    """Split segments into sub-segments of at most ``max_windows`` windows, with longer, more selective cores.

    Windows are grouped by their distance from the anchor, so identical windows still get the same core. With one
    window per sub-segment, the core covers the entire window.
    """
    anchor = col("anchor")
    last_window = col("n_windows") - 1
    steps = sequence(
        floor((anchor - last_window) / max_windows), floor(anchor / max_windows)
    )
    core_start = anchor - col("step") * max_windows
    first = greatest(core_start - max_windows + 1, lit(0))
    last = least(core_start, last_window)
    split_columns = {
        "core": xxhash64(
            substring("bytes", (core_start + 1).cast("int"), window - max_windows + 1)
        ),
        "start": col("start") + first,
        "n_windows": last - first + 1,
        "anchor": anchor - first,
        "bytes": substring(
            "bytes", (first + 1).cast("int"), (last - first + window).cast("int")
        ),
    }
    return (
        segments.withColumn("step", explode(steps))
        .withColumns(split_columns)
        .drop("step")
    )
