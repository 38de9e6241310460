"""Near-duplicate detection using SimHash fingerprints, compared 64 at a time on bit planes."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from barograph.functions.columns import ColumnOrName, column
from barograph.llm.batches import concat_ranges, text_udf, rebatch_by_key
from barograph.llm.bit_planes import (
    LANES,
    carry_save_add,
    pack_bits,
    to_planes,
    unpack_bits,
)
from barograph.llm.components import EDGE_SCHEMA, UnionFind, find_connected_components
from barograph.llm.frames import (
    find_hot_keys,
    row_key,
    unique_column_name,
    materialise,
    text_bytes,
)
from barograph.operators.joins import Lookup

_BITS = 64
_HASH_SEED = 42
_SHINGLES_PER_BATCH = np.iinfo(np.uint16).max
_ROWS_PER_BATCH = 1 << 14
_COMPARISONS_PER_BATCH = 1 << 14
_PLANES_BETWEEN_CHECKS = 8
_ALL_LANES = ~np.uint64(0)


@dataclass(frozen=True)
class SimHash:
    """Similarity and partitioning settings for near-duplicate detection.

    Two fingerprints within Hamming distance ``max_distance`` match on at least ``key_parts`` of
    ``max_distance + key_parts`` bands, so they share a bucket for some combination of ``key_parts`` bands. Neither
    ``key_parts`` nor ``tile_rows`` affects the result. ``key_parts=2`` gives 15 bucket keys of 21 bits; for more
    than a billion documents, ``key_parts=4`` gives 70 keys of 32 bits.
    """

    shingle_words: int = 4
    max_distance: int = 4
    key_parts: int = 2
    tile_rows: int = 1024

    def __post_init__(self):
        if (
            min(
                self.shingle_words,
                self.key_parts,
                self.tile_rows,
                self.max_distance + 1,
            )
            < 1
        ):
            raise ValueError(
                "The distance cannot be negative, and the other settings must be positive."
            )
        if self.max_distance + self.key_parts > _BITS:
            raise ValueError(
                f"A fingerprint cannot be cut into more than {_BITS} parts."
            )

    def key_masks(self) -> list[int]:
        """Return a signed 64-bit mask for each combination of ``key_parts`` bands."""
        n_bands = self.max_distance + self.key_parts
        band_sets = combinations(range(n_bands), self.key_parts)
        return [
            pack_bits(np.isin(np.arange(_BITS) % n_bands, bands)).view(np.int64).item()
            for bands in band_sets
        ]


def _majority_bits(text: bytes, shingle_words: int) -> np.ndarray:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, skip, None)
                for skip in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED))
    votes = np.zeros(_BITS, np.int64)
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), np.uint64)):
        votes += 2 * unpack_bits(batch[:, None]).sum(axis=0, dtype=np.uint16).astype(
            np.int64
        ) - len(batch)
    return votes > 0


def fingerprint(text: ColumnOrName, shingle_words: int = 4) -> Column:
    """Compute a text's 64-bit SimHash. A bit is set if it is set in more than half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z is lowercased. Text with fewer than ``shingle_words`` words
    forms a single shingle. Null text or text with no words yields zero.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        bits = np.array(
            [_majority_bits(value, shingle_words) for value in texts.to_pylist()], bool
        )
        return pa.array(pack_bits(bits).view(np.int64).ravel())

    return text_udf(compute_fingerprints, "long")(text_bytes(text))


def _find_lanes_within_radius(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with its block's active lanes; return probe and lane indices within Hamming ``radius``.

    Each lane has a counter, bit-sliced like the fingerprints and initialised to overflow when the distance
    exceeds the radius. A comparison is pruned once all of its lanes have overflowed.
    """
    n_bits = max(radius.bit_length(), 1)
    initial_count = (1 << n_bits) - 1 - radius
    counter_bits = [
        np.full(len(probes), _ALL_LANES * np.uint64(initial_count >> i & 1))
        for i in range(n_bits)
    ]
    probe_idx = np.arange(len(probes))
    for first_bit in range(0, _BITS, _PLANES_BETWEEN_CHECKS):
        for bit in range(first_bit, first_bit + _PLANES_BETWEEN_CHECKS, 2):
            mismatches = (
                planes[b][blocks] ^ -(probes >> b & 1) for b in (bit, bit + 1)
            )
            counter_bits[0], carry = carry_save_add(counter_bits[0], *mismatches)
            for i in range(1, n_bits):
                counter_bits[i], carry = (
                    counter_bits[i] ^ carry,
                    counter_bits[i] & carry,
                )
            lane_masks = lane_masks & ~carry
        active = np.flatnonzero(lane_masks)
        probe_idx, probes, blocks, lane_masks, *counter_bits = (
            x[active] for x in (probe_idx, probes, blocks, lane_masks, *counter_bits)
        )
    match_idx, lane_idx = np.nonzero(unpack_bits(lane_masks[:, None]))
    return probe_idx[match_idx], lane_idx


def _build_tile_edges(
    tiles: np.ndarray, fingerprints: np.ndarray, radius: int
) -> pa.RecordBatch:
    """Build edges that connect all fingerprints within Hamming ``radius`` in each tile. ``tiles`` must be sorted."""
    union_find = UnionFind(fingerprints)
    planes = to_planes(fingerprints, _BITS)
    # Compare each row with all later rows in its tile, across every block that contains them.
    last_rows = np.searchsorted(tiles, tiles, "right") - 1
    probe_rows = np.flatnonzero(last_rows > np.arange(len(tiles)))
    first_blocks = (probe_rows + 1) // LANES
    n_blocks = last_rows[probe_rows] // LANES - first_blocks + 1
    all_rows = np.repeat(probe_rows, n_blocks)
    all_blocks = concat_ranges(first_blocks, n_blocks)
    for i in range(0, len(all_rows), _COMPARISONS_PER_BATCH):
        rows = all_rows[i : i + _COMPARISONS_PER_BATCH]
        blocks = all_blocks[i : i + _COMPARISONS_PER_BATCH]
        n_before = np.maximum(rows + 1 - blocks * LANES, 0).astype(np.uint64)
        n_after = np.maximum((blocks + 1) * LANES - 1 - last_rows[rows], 0).astype(
            np.uint64
        )
        masks = (_ALL_LANES << n_before) & (_ALL_LANES >> n_after)
        probe_idx, lane_idx = _find_lanes_within_radius(
            planes, fingerprints[rows].view(np.uint64), blocks, masks, radius
        )
        union_find.join(rows[probe_idx], blocks[probe_idx] * LANES + lane_idx)
    return union_find.links()


def build_fingerprint_edges(fingerprints: DataFrame, config: SimHash) -> DataFrame:
    """Build edges (``node``, ``target``) whose connected components are the near-duplicate ``fingerprint`` groups.

    Fingerprints are deduplicated first. A bucket larger than ``tile_rows`` is salted into sub-buckets, and each
    pair of sub-buckets forms a tile for one task, so a skewed bucket is searched exhaustively without loading all
    of it into memory.
    """
    buckets = (
        xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask))
        for mask in config.key_masks()
    )
    bucketed = (
        fingerprints.select("fingerprint")
        .distinct()
        .withColumn("bucket", explode(array(*buckets)))
    )
    salt_counts = bucketed.groupBy("bucket").agg(
        ceil(count("*") / config.tile_rows).alias("n_hands")
    )
    joined = Lookup(salt_counts.where("n_hands > 1"), ["bucket"]).join(
        bucketed, "left", ["fingerprint"]
    )

    salt = pmod(xxhash64("fingerprint"), "n_hands")
    other_salts = array_remove(sequence(lit(0), col("n_hands") - 1), salt)
    tile = xxhash64("bucket", least(salt, "other_hand"), greatest(salt, "other_hand"))
    tiled = joined.withColumn("other_hand", explode_outer(other_salts)).select(
        tile.alias("tile"), "fingerprint"
    )
    radius = config.max_distance

    def build_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile", _ROWS_PER_BATCH):
            yield _build_tile_edges(
                batch["tile"].to_numpy(), batch["fingerprint"].to_numpy(), radius
            )

    return (
        tiled.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(build_edges, EDGE_SCHEMA)
    )


def _with_roots(
    documents: DataFrame, config: SimHash, id_column: str, text_column: str
) -> DataFrame:
    """Return each document's ``id``, ``key``, ``fingerprint`` and the ``root`` fingerprint of its component.

    ``row_no`` lets joins distribute even identical rows across partitions. It is materialised first so that it
    stays stable across task retries.
    """
    fingerprints = materialise(
        documents.select(
            column(id_column).alias("id"),
            row_key(id_column, text_column).alias("key"),
            fingerprint(text_column, config.shingle_words).alias("fingerprint"),
            monotonically_increasing_id().alias("row_no"),
        )
    )
    roots = find_connected_components(
        build_fingerprint_edges(fingerprints, config)
    ).withColumnRenamed("node", "fingerprint")
    joined = Lookup(roots, ["fingerprint"]).join(fingerprints, "left", ["row_no"])
    return joined.withColumn("root", coalesce("root", "fingerprint"))


def find_near_duplicate_groups(
    documents: DataFrame,
    config: SimHash = SimHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's id, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Null and empty texts have fingerprint zero, so they fall in one group. Duplicate rows are preserved. Documents
    with null ids are matched as usual, but a group containing only null ids has a null ``component_id``.
    """
    members = _with_roots(documents, config, id_column, text_column)
    groups = members.groupBy("root").agg(
        F.min("id").alias("least_id"), count("*").alias("n_members")
    )
    joined = Lookup(groups.where("n_members > 1").drop("n_members"), ["root"]).join(
        members, "left", ["row_no"]
    )
    return joined.select(
        col("id").alias(id_column),
        "fingerprint",
        coalesce("least_id", "id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    config: SimHash = SimHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row per group from ``find_near_duplicate_groups``, preserving the input columns.

    The row with the minimum id is kept, with nulls ordered last. Ties are broken by a hash of the text, and
    arbitrarily among rows with the same id and text. Selection uses only the keys. Texts are not shuffled if the
    measured size of the keys to drop is small enough to broadcast; otherwise they are shuffled once.
    """
    key = unique_column_name(documents, "_key")
    members = _with_roots(documents, config, id_column, text_column).withColumnRenamed(
        "key", key
    )
    key_counts = materialise(
        members.groupBy("root", "id", key).agg(count("*").alias("n_rows"))
    )
    first = F.min(struct(col("id").isNull(), "id", key, "n_rows")).alias("first")
    canonical_keys = materialise(
        key_counts.groupBy("root").agg(first).select(f"first.{key}", "first.n_rows")
    )

    def filter_by_keys(df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
        lookup = Lookup(keys.select(key), [key])
        return (
            lookup.join(df, how) if lookup.is_small else df.join(lookup.table, key, how)
        )

    keyed_docs = documents.withColumn(key, row_key(id_column, text_column))
    if not (hot_keys := find_hot_keys(members, key)).isEmpty():
        deduped_hot_docs = keyed_docs.join(hot_keys, key, "left_semi").dropDuplicates(
            [key]
        )
        keyed_docs = keyed_docs.join(hot_keys, key, "left_anti").union(deduped_hot_docs)
    deduped = filter_by_keys(
        keyed_docs,
        key_counts.join(canonical_keys.where("n_rows = 1"), key, "left_anti"),
        "left_anti",
    )
    if not (duplicate_keys := canonical_keys.where("n_rows > 1")).isEmpty():
        deduped = deduped.union(
            filter_by_keys(keyed_docs, duplicate_keys, "left_semi").dropDuplicates(
                [key]
            )
        )
    return deduped.drop(key)
