"""Pack tokenised documents into fixed-length training sequences using best-fit decreasing bin packing.

Following Ding et al., "Fewer truncations improve language modeling" (2024), a document is split only if it is
longer than the context window.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    call_function,
    col,
    collect_list,
    concat,
    desc,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from barograph.functions.columns import column
from barograph.llm.batches import iter_text_slices
from barograph.llm.frames import unique_column_name, materialise, valid_text
from barograph.llm.tokenizing import Encoder

_TEXT_BYTES_PER_BATCH = 3 << 20
_SEQUENCES_PER_SHARD = 1 << 32


class OpenWindows:
    """Tracks partially filled windows in a segment tree indexed by remaining capacity."""

    def __init__(self, capacity: int):
        self.capacity, self.n_opened = capacity, 0
        self._first_leaf = 1 << capacity.bit_length()
        self._counts = [0] * (2 * self._first_leaf)
        self._windows_with = defaultdict(list)

    def _count(self, remaining: int, delta: int) -> None:
        node = self._first_leaf + remaining
        while node:
            self._counts[node] += delta
            node //= 2

    def _tightest_room(self, length: int) -> int | None:
        node = self._first_leaf + length
        while not self._counts[node]:
            while node % 2:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self._first_leaf:
            node = 2 * node + (not self._counts[2 * node])
        return node - self._first_leaf

    def place(self, length: int) -> tuple[int, int]:
        """Assign a chunk to the best-fit window, opening one if none fits. Return the window index and offset."""
        if not 0 < length <= self.capacity:
            raise ValueError(
                f"A piece of {length} tokens does not fit a window of {self.capacity}."
            )
        remaining = self._tightest_room(length)
        if remaining is None:
            window_idx = self.n_opened
            remaining = self.capacity
            self.n_opened += 1
        else:
            window_idx = self._windows_with[remaining].pop()
            self._count(remaining, -1)
        if remaining > length:
            self._windows_with[remaining - length].append(window_idx)
            self._count(remaining - length, 1)
        return window_idx, self.capacity - remaining


def tokenise_and_chunk(
    documents: DataFrame,
    tokenizer: str,
    window: int = 4096,
    eos_id: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenise each document, append ``eos_id``, and split it into full windows plus a remainder, without a shuffle.

    ``tokenizer`` is a definition from ``read_tokenizer``. Each chunk has ``doc_id``, ``copy_no``, its ``start`` and
    ``length`` within the document's ``doc_tokens`` tokens, and its token ``ids`` as little-endian 32-bit integers.

    Null or empty text yields only ``eos_id``. Rows with null or duplicate ids are all kept; ``copy_no`` numbers
    rows with the same id in a batch from 0, so that packing can distribute them across shards.
    """
    tokenizer_bc = documents.sparkSession.sparkContext.broadcast(tokenizer)
    texts = documents.select(
        column(id_column).alias("doc_id"), valid_text(text_column).alias("text")
    )
    column_names = ["doc_id", "copy_no", "start", "length", "doc_tokens", "ids"]

    def chunk_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = None
        for docs in (
            batch[part]
            for batch in batches
            for part in iter_text_slices(batch["text"], _TEXT_BYTES_PER_BATCH)
        ):
            encode = encode or Encoder(tokenizer_bc.value)
            chunks = []
            id_counts = Counter()
            for row_idx, (doc_id, token_ids) in enumerate(
                zip(docs["doc_id"].to_pylist(), encode(docs["text"]))
            ):
                token_ids = np.append(token_ids, np.uint32(eos_id)).astype(
                    "<u4", copy=False
                )
                for start in range(0, len(token_ids), window):
                    chunk = token_ids[start : start + window]
                    chunks.append(
                        (
                            row_idx,
                            id_counts[doc_id],
                            start,
                            len(chunk),
                            len(token_ids),
                            chunk.tobytes(),
                        )
                    )
                id_counts[doc_id] += 1
            row_indices, *columns = map(pa.array, zip(*chunks))
            yield pa.record_batch(
                [docs["doc_id"].take(row_indices), *columns], names=column_names
            )
        # The Python worker is reused across tasks, so release the vocabulary's memory explicitly.
        del encode
        pa.default_memory_pool().release_unused()

    column_types = [texts.dtypes[0][1], "long", "long", "long", "long", "binary"]
    return texts.mapInArrow(
        chunk_partition, ", ".join(map(" ".join, zip(column_names, column_types)))
    )


def pack_chunks(
    chunks: DataFrame, window: int = 4096, shard_pieces: int = 4096
) -> DataFrame:
    """Assign each chunk from ``tokenise_and_chunk`` a ``sequence_id`` and an ``offset``, packed contiguously from 0.

    Chunks are hash-partitioned into shards of about ``shard_pieces`` rows. Each shard is packed independently,
    which costs about half a window of padding per shard. Spark sorts the chunks by descending length and a task
    tracks only the remaining capacity of its open windows, so other columns stream through regardless of size.
    Sequence ids are not consecutive.
    """
    chunks = materialise(chunks.drop("sequence_id", "offset"))
    shard = unique_column_name(chunks, "_shard")
    n_shards = max(math.ceil(chunks.count() / shard_pieces), 1)

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_shard, windows = None, None
        for batch in batches:
            assignments = []
            for shard_id, length in zip(
                batch[shard].to_pylist(), batch["length"].to_pylist()
            ):
                if shard_id != current_shard:
                    current_shard = shard_id
                    windows = OpenWindows(window)
                window_idx, offset = windows.place(length)
                assignments.append(
                    (shard_id * _SEQUENCES_PER_SHARD + window_idx, offset)
                )
            sequence_ids, offsets = map(pa.array, zip(*assignments))
            yield batch.drop_columns(shard).append_column(
                "sequence_id", sequence_ids
            ).append_column("offset", offsets)

    sharded = chunks.withColumn(
        shard, pmod(xxhash64("doc_id", "copy_no", "start", "length"), lit(n_shards))
    )
    ordered = sharded.repartition(shard).sortWithinPartitions(
        shard, desc("length"), "doc_id", "copy_no", "start"
    )
    output_template = chunks.withColumns(
        dict.fromkeys(["sequence_id", "offset"], lit(None).cast("long"))
    )
    return ordered.mapInArrow(pack_partition, output_template.schema)


def assemble_sequences(
    packed: DataFrame, window: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed chunks into one row per sequence, with ``n_tokens``, chunk ``offsets`` and token ``ids``.

    The ids are padded to ``window`` tokens unless the token count is already a power of two.
    """
    chunks = sort_array(collect_list(struct("offset", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), chunks.alias("pieces")
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, chunk: concat(acc, chunk))
    padded = call_function(
        "rpad", token_ids, lit(4 * window), lit(pad_id.to_bytes(4, "little"))
    )
    token_ids = when(bit_count("n_tokens") == 1, token_ids).otherwise(padded)
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("offsets"),
        token_ids.alias("ids"),
    )
