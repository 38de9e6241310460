"""Exact top-k search by integer inner product, on a bit-sliced index.

The index stores each block of vectors as one bitmap per dimension and bit. A query's scores for a whole block
are computed with bitmap arithmetic, and the top rows are selected by scanning from the most significant slice,
as in Rinfret, O'Neil and O'Neil, "Bit-sliced index arithmetic" (2001).
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    xxhash64,
)

from barograph.functions.columns import column
from barograph.llm.bit_planes import (
    LANES,
    carry_save_add,
    pack_bits,
    to_planes,
    unpack_bits,
)
from barograph.llm.frames import materialise

# Inner products of vectors within this squared norm cannot overflow 64 bits.
_MAX_SQUARED_NORM = float(2**62)
_SCORES_PER_BATCH = 1 << 15


def quantise(
    vectors: DataFrame,
    scale: float,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each vector's integer ``id`` and quantised ``levels``: ``floor(scale * x)`` per component.

    Rows are dropped if the id or vector is null, a component is null or non-finite, or the norm is large
    enough that a score could overflow 64 bits.
    """
    scaled = transform(column(vector_column), lambda x: x.cast("double") * scale)
    squared_norm = aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x)
    valid_vectors = vectors.where(
        column(id_column).isNotNull() & (squared_norm <= _MAX_SQUARED_NORM)
    )
    levels = transform(scaled, lambda x: floor(x))
    return valid_vectors.select(
        column(id_column).cast("long").alias("id"), levels.alias("levels")
    )


def _to_padded_matrix(levels: pa.Array, min_width: int) -> np.ndarray:
    """Stack vectors as matrix rows, right-padded with zeros to at least ``min_width`` columns."""
    lengths = levels.value_lengths().to_numpy()
    matrix = np.zeros((len(levels), max(lengths.max(), min_width)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = levels.flatten().to_numpy()
    return matrix


def build_index(quantised: DataFrame, block_rows: int = 4096) -> DataFrame:
    """Index the quantised vectors without a shuffle. The result is a regular DataFrame and can be saved.

    Each row holds one block: its sorted ``ids``, the minimum level per dimension (``floors``), and the bit
    ``slices`` of the levels after subtracting those minimums.
    """

    def build_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), block_rows):
                block = batch[start : start + block_rows].sort_by("id")
                by_dimension = np.ascontiguousarray(
                    _to_padded_matrix(block["levels"], 1).T
                )
                min_levels = by_dimension.min(axis=1)
                deltas = by_dimension - min_levels[:, None]
                slices = to_planes(
                    deltas, max(int(deltas.max()).bit_length(), 1)
                ).tobytes()
                yield pa.record_batch(
                    {
                        "ids": [block["id"].to_numpy()],
                        "floors": [min_levels],
                        "slices": [slices],
                    }
                )

    return materialise(
        quantised.mapInArrow(
            build_blocks, "ids array<long>, floors array<long>, slices binary"
        )
    )


def _weighted_sums(slices: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute each query's weighted sum of attributes (bit, attribute, word) as bit slices (bit, query, word).

    Weights must be non-negative and the last attribute all zeros. Each set bit of a weight adds a shifted copy of
    the attribute's slices. The bitmaps at each bit position are reduced to one, and carries propagate to the next.
    """
    n_attributes, addends = slices.shape[1], []
    for shift in range(int(weights.max()).bit_length()):
        is_set = (weights >> shift & 1).astype(bool)
        indices = np.sort(
            np.where(is_set, np.arange(n_attributes - 1), n_attributes - 1), axis=1
        )
        addends.append(indices[:, : is_set.sum(axis=1).max()].T)

    zero = np.zeros((1, len(weights), slices.shape[2]), np.uint64)
    sums, carries = [], []
    for position in range(len(slices) + int(weights.sum(axis=1).max()).bit_length()):
        shifted = (
            slices[bit][indices]
            for bit, indices in zip(range(position, -1, -1), addends)
            if bit < len(slices)
        )
        operands = np.concatenate([*shifted, *carries, zero])
        carries = []
        while third := len(operands) // 3:
            operands[2 * third : 3 * third], carry = carry_save_add(
                *operands[: 3 * third].reshape(3, third, *zero.shape[1:])
            )
            operands = operands[2 * third :]
            carries.append(carry)
        if len(operands) == 2:
            carries.append(operands[:1] & operands[1:])
        sums.append(np.bitwise_xor.reduce(operands))
    return np.stack(sums)


def _select_top_k_rows(
    sums: np.ndarray, eligible: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and row indices of the ``k`` largest sums among each query's eligible rows."""
    selected, tied = np.zeros_like(eligible), eligible
    for bitmap in sums[::-1]:
        candidates = selected | (tied & bitmap)
        exceeds_k = np.bitwise_count(candidates).sum(axis=1, keepdims=True) > k
        selected = np.where(exceeds_k, selected, candidates)
        tied = tied & np.where(exceeds_k, bitmap, ~bitmap)
    # Rows still tied have exactly the cutoff score, so fill the remaining slots in row order.
    selected = unpack_bits(selected)
    tied = unpack_bits(tied)
    n_remaining = k - np.count_nonzero(selected, axis=1, keepdims=True)
    return np.nonzero(
        selected | (tied & (np.cumsum(tied, axis=1, dtype=np.int32) <= n_remaining))
    )


def _search_block(block: pa.StructScalar, k: int) -> pa.RecordBatch:
    """Return the top ``k`` rows of one index block for each of the ``queries`` joined to it."""
    ids = block["ids"].values.to_numpy()
    min_levels = block["floors"].values.to_numpy()
    slices = np.frombuffer(block["slices"].as_py(), "<u8").reshape(
        -1, len(min_levels), math.ceil(len(ids) / LANES)
    )
    query_ids, query_keys, levels = block["queries"].values.flatten()
    query_ids = query_ids.to_numpy()
    levels = _to_padded_matrix(levels, len(min_levels))[:, : len(min_levels)]

    # Negative weights apply to the complemented deltas. This and the minimums offset a query's scores by a constant.
    attributes = np.concatenate([slices, ~slices, np.zeros_like(slices[:, :1])], axis=1)
    weights = np.maximum(np.hstack([levels, -levels]), 0)
    score_offsets = levels @ min_levels + np.minimum(levels, 0).sum(axis=1) * (
        (1 << len(slices)) - 1
    )

    results = []
    batch_size = math.ceil(_SCORES_PER_BATCH / (slices.shape[2] * LANES))
    for start in range(0, len(levels), batch_size):
        sums = _weighted_sums(attributes, weights[start : start + batch_size])
        query_idx, row_idx = _select_top_k_rows(
            sums, pack_bits(ids != query_ids[start : start + batch_size, None]), k
        )
        bits = (
            sums[:64, query_idx, row_idx // LANES].view(np.int64) >> (row_idx % LANES)
            & 1
        )
        results.append(
            (
                query_idx + start,
                row_idx,
                (bits << np.arange(len(bits))[:, None]).sum(axis=0),
            )
        )
    query_idx, row_idx, raw_scores = map(np.concatenate, zip(*results))
    hits = [
        query_ids[query_idx],
        query_keys.take(query_idx),
        ids[row_idx],
        raw_scores + score_offsets[query_idx],
    ]
    return pa.record_batch(hits, names=["query_id", "query_key", "id", "score"])


def search(
    index: DataFrame, queries: DataFrame, k: int, query_rows: int = 4096
) -> DataFrame:
    """Find up to ``k`` indexed vectors with the largest inner product for each quantised query.

    Returns ``query_id``, 1-based ``rank``, ``id`` and ``score``. Ties go to the smaller id, and rows with the
    query's own id are excluded. Queries are shuffle-joined to the index in blocks of about ``query_rows``,
    so their number is not limited, and tasks emit only the top ``k`` rows per index block and query.

    Vectors of unequal length are zero-padded. Duplicate indexed rows are kept, duplicate queries are
    deduplicated, and different queries that share an id are ranked separately.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    queries = materialise(
        queries.select("id", xxhash64("levels").alias("key"), "levels").distinct()
    )
    n_query_blocks = max(math.ceil(queries.count() / query_rows), 1)
    n_cores = index.sparkSession.sparkContext.defaultParallelism
    n_buckets = max(n_query_blocks, 2 * n_cores)

    bucketed_index = index.withColumn("shelf", pmod(xxhash64("ids"), lit(n_buckets)))
    query_blocks = queries.groupBy(
        pmod(xxhash64("id", "key"), lit(n_query_blocks)).alias("query_block")
    ).agg(collect_list(struct("id", "key", "levels")).alias("queries"))

    def replicate_rows(df: DataFrame, key_column: str, n_replicas: int) -> DataFrame:
        replica_ids = explode(sequence(lit(0).cast("long"), lit(n_replicas - 1)))
        return df.withColumn(key_column, replica_ids).repartition(
            n_buckets, "shelf", "query_block"
        )

    def search_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _search_block(block, k)
            for batch in batches
            for block in batch.to_struct_array()
        )

    rank_window = Window.partitionBy("query_id", "query_key").orderBy(
        desc("score"), "id"
    )
    return (
        replicate_rows(bucketed_index, "query_block", n_query_blocks)
        .join(
            replicate_rows(query_blocks, "shelf", n_buckets), ["shelf", "query_block"]
        )
        .mapInArrow(search_blocks, "query_id long, query_key long, id long, score long")
        .select("query_id", row_number().over(rank_window).alias("rank"), "id", "score")
        .where(col("rank") <= k)
    )
