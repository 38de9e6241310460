"""Licence detection: MinHash LSH over text windows finds candidate templates, and shingle containment verifies them.

Uses only built-in Spark expressions. Full texts are never shuffled, only short excerpts around candidates.
"""

import math
import random
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_position,
    array_union,
    broadcast,
    col,
    concat_ws,
    explode,
    explode_outer,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    struct,
    transform,
    xxhash64,
)

from barograph.functions.columns import column
from barograph.llm.frames import valid_text
from barograph.llm.license_templates import COMMON_TEMPLATES, Template
from barograph.operators.reshape import union_all

# Hashes and multipliers are limited to 31 bits so that their product never overflows.
_HASH_MASK = 2**31 - 1
_SEED = 20_240_229


@dataclass(frozen=True)
class LicenseScanConfig:
    """Match threshold, target recall and LSH parameters for a licence scan.

    Templates are indexed in chunks of ``piece_shingles``. Text windows of ``window_shingles`` overlap so that every
    chunk-sized span falls within one window. Templates are broadcast in batches of ``broadcast_chars`` characters.
    """

    shingle_words: int = 3
    min_containment: float = 0.8
    recall: float = 0.999
    window_shingles: int = 8
    piece_shingles: int = 3
    band_rows: int = 1
    broadcast_chars: int = 200_000

    def __post_init__(self):
        if not (0 < self.recall < 1 and 0 < self.min_containment <= 1):
            raise ValueError(
                "recall must lie between 0 and 1, and min_containment above 0 and at most at 1."
            )
        if not 1 <= self.piece_shingles < self.window_shingles:
            raise ValueError(
                "A piece must have at least one shingle, and fewer than a window."
            )

    @property
    def stride(self) -> int:
        return self.window_shingles - self.piece_shingles + 1

    @property
    def least_similarity(self) -> float:
        """A lower bound on the Jaccard similarity of the best chunk-window pair for a matching template."""
        min_shared = {
            size: max(int(self.min_containment * size), 1)
            for size in range(1, self.piece_shingles + 1)
        }
        return min(
            n_shared / (self.window_shingles + size - n_shared)
            for size, n_shared in min_shared.items()
        )

    @property
    def n_bands(self) -> int:
        """The minimum number of bands for a pair at ``least_similarity`` to collide with probability ``recall``."""
        return math.ceil(
            math.log(1 - self.recall)
            / math.log(1 - self.least_similarity**self.band_rows)
        )


def _extract_words(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]+"), 0)


def _build_shingles(words: Column, n_words: int) -> Column:
    """Return the shingles of ``words`` in order. The array must contain at least ``n_words`` words."""
    starts = sequence(lit(0), F.size(words) - n_words)
    return transform(
        starts,
        lambda start: concat_ws(
            " ", *(words[start + offset] for offset in range(n_words))
        ),
    )


def _explode_band_keys(
    df: DataFrame, starts: Column, length: int, config: LicenseScanConfig
) -> DataFrame:
    """Emit one ``band_key`` row per LSH band and span of ``words``, with the span's shingle offset as ``start``.

    Spans and bands are exploded rather than mapped over to keep the inner loop in Spark's generated code.
    """
    rng = random.Random(_SEED)
    multipliers = [
        [rng.getrandbits(31) | 1 for _ in range(config.band_rows)]
        for _ in range(config.n_bands)
    ]
    shingles = _build_shingles(col("words"), config.shingle_words)
    span_hashes = [get("hashes", col("start") + offset) for offset in range(length)]
    minhashes = (
        least(
            *((h * col("band")[row]).bitwiseAND(_HASH_MASK) for h in span_hashes),
            lit(_HASH_MASK),
        )
        for row in range(config.band_rows)
    )
    return (
        df.withColumn(
            "hashes",
            transform(
                shingles, lambda shingle: xxhash64(shingle).bitwiseAND(_HASH_MASK)
            ),
        )
        .withColumn("start", explode_outer(starts))
        .withColumn("band", explode(lit(multipliers)))
        .select(
            *df.columns, "start", xxhash64(col("band")[0], *minhashes).alias("band_key")
        )
    )


def _tokenise_texts(texts: DataFrame, config: LicenseScanConfig) -> DataFrame:
    """Replace ``text`` with a ``words`` array, dropping rows too short to form a shingle."""
    # Wrapping the words in explode evaluates them once; a plain column would be recomputed for the filter.
    tokenised = texts.withColumn(
        "words", explode(array(_extract_words(col("text"))))
    ).drop("text")
    return tokenised.where(F.size("words") >= config.shingle_words)


def _batch_templates(
    templates: Sequence[Template], max_chars: int
) -> Iterator[list[tuple[int, Template]]]:
    batch, batch_chars = [], 0
    for idx, template in enumerate(templates):
        if batch and batch_chars + len(template.text or "") > max_chars:
            yield batch
            batch, batch_chars = [], 0
        batch.append((idx, template))
        batch_chars += len(template.text or "")
    yield batch


def _build_template_table(
    spark: SparkSession, batch: list[tuple[int, Template]]
) -> DataFrame:
    rows = array(
        *(
            struct(*map(lit, (idx, name or "", text or "")))
            for idx, (name, text) in batch
        )
    )
    typed_rows = rows.cast(
        "array<struct<template_no: int, license: string, text: string>>"
    )
    return spark.range(0, 1, numPartitions=1).select(inline(typed_rows))


def _match_templates(
    texts: DataFrame, templates: DataFrame, config: LicenseScanConfig
) -> DataFrame:
    def build_offsets(length: int, stride: int) -> Column:
        """Return span start offsets every ``stride`` shingles, plus one for a span ending at the end of the text."""
        last_start = greatest(F.size("hashes") - length, lit(0))
        return array_union(sequence(lit(0), last_start, lit(stride)), array(last_start))

    chunks = _explode_band_keys(
        templates,
        build_offsets(config.piece_shingles, config.piece_shingles),
        config.piece_shingles,
        config,
    )
    index = chunks.select(
        "band_key",
        "template_no",
        col("start").alias("piece_start"),
        F.size("words").alias("span"),
    )
    windows = _explode_band_keys(
        texts,
        build_offsets(config.window_shingles, config.stride),
        config.window_shingles,
        config,
    )

    # Each LSH collision estimates the template's start offset. Bucketing it maps all collisions for a notice to one
    # or two excerpts, padded on both sides to fit a notice up to twice the template's length.
    bucket_size = col("span") + config.window_shingles
    excerpt_start = greatest(
        (floor((col("start") - col("piece_start")) / bucket_size) - 1) * bucket_size,
        lit(0),
    ).cast("int")
    candidates = (
        windows.join(broadcast(index), "band_key")
        .select(
            "doc_id",
            "template_no",
            excerpt_start.alias("first"),
            F.slice("words", excerpt_start + 1, 4 * bucket_size).alias("excerpt"),
        )
        .distinct()
    )

    template_shingles = array_distinct(
        _build_shingles(col("words"), config.shingle_words)
    )
    return (
        candidates.join(
            broadcast(templates.withColumn("wanted", template_shingles)), "template_no"
        )
        .withColumn("seen", _build_shingles(col("excerpt"), config.shingle_words))
        .withColumn("shared", array_intersect("seen", "wanted"))
        .select(
            "doc_id",
            "license",
            "template_no",
            (F.size("shared") / F.size("wanted")).alias("containment"),
            (col("first") + array_position("seen", get("shared", 0)) - 1).alias(
                "word_no"
            ),
        )
        .where(col("containment") >= config.min_containment)
    )


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = COMMON_TEMPLATES,
    config: LicenseScanConfig = LicenseScanConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Detect licence notices and return the best match for each ``doc_id`` and ``license``.

    ``containment`` is the exact fraction of the distinct shingles of template ``template_no`` found in one excerpt,
    and ``word_no`` is the word offset of the first matching shingle. Words are case-insensitive runs of letters and
    digits. Candidates are verified, so there are no false positives; the false negative probability is at most
    ``1 - config.recall``. Templates should be notices or opening paragraphs, as the cost per match is quadratic in
    template length.

    Texts and templates that are null or shorter than a shingle match nothing. Rows with the same id, including
    null, are grouped together. Ties go to the earlier template, then the earlier position in the text.
    """
    spark = documents.sparkSession
    texts = _tokenise_texts(
        documents.select(
            column(id_column).alias("doc_id"), valid_text(text_column).alias("text")
        ),
        config,
    )
    template_tables = (
        _tokenise_texts(_build_template_table(spark, batch), config)
        for batch in _batch_templates(templates, config.broadcast_chars)
    )
    best_match = F.min(
        struct(-col("containment"), "template_no", "word_no", "containment")
    ).alias("best")
    return (
        union_all(_match_templates(texts, table, config) for table in template_tables)
        .groupBy("doc_id", "license")
        .agg(best_match)
        .select(
            "doc_id", "license", "best.containment", "best.template_no", "best.word_no"
        )
    )
