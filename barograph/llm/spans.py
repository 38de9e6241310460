"""Utilities for removing byte ranges from text."""

from functools import partial

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, coalesce, lit, size, when

from barograph.llm.batches import text_udf

# Half-open byte ranges within a text: ``start`` is inclusive and ``end`` is exclusive.
SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
ARROW_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


def covered_bytes(spans: Column) -> Column:
    """Return the total length of ``spans`` in bytes. The spans must not overlap."""
    return aggregate(
        spans,
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def cut_out(
    texts: pa.Array, all_spans: pa.Array, whole_characters: bool = False
) -> pa.Array:
    """Remove sorted, non-overlapping spans from each text. Return null for texts with no spans.

    If ``whole_characters`` is set, also drop partial UTF-8 characters left at span boundaries.
    """
    results = []
    for text, spans in zip(texts, all_spans.to_pylist()):
        if not spans:
            results.append(None)
            continue
        data, bounds = text.as_py(), [
            0,
            *(bound for span in spans for bound in (span["start"], span["end"])),
            None,
        ]
        parts = [data[start:end] for start, end in zip(bounds[::2], bounds[1::2])]
        results.append(
            b"".join(
                part.decode(errors="ignore").encode() if whole_characters else part
                for part in parts
            )
        )
    return pa.array(results, pa.binary())


def remove_spans(text: Column, spans: Column, whole_characters: bool) -> Column:
    """Apply ``cut_out`` to a binary column. Texts with no spans are unchanged and are not sent to Python."""
    udf_input = when(size(spans) > 0, text).otherwise(lit(b""))
    return coalesce(
        text_udf(partial(cut_out, whole_characters=whole_characters), "binary")(
            udf_input, spans
        ),
        text,
    )
