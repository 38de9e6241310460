"""Build the Burrows-Wheeler transform (BWT), LCP array and suffix array of a string collection, column by column.

This follows Bauer, Cox and Rosone, "Lightweight algorithms for constructing and inverting the BWT of string
collections" (2013), and the longest common prefix (LCP) extension by Cox, Garofalo, Rosone and Sciortino (2016).
Each pass inserts one more symbol from every string, right to left. Intermediate rows are stored in a file that
is only read sequentially, while the next pass's file is written.

Each symbol is a fixed number of bytes, since wider symbols mean both fewer passes and fewer rows. LCP lengths
are measured in bytes regardless of symbol width.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs

from barograph.llm.batches import sizes_to_offsets

_BLOCK_ROWS = 1 << 16
_SCHEMA = pa.schema({"bwt": pa.int32(), "lcp": pa.int32(), "suffix": pa.int32()})
_NO_BOUND = np.iinfo(np.int32).max


class SuffixRows(NamedTuple):
    """Suffixes in lexicographic order. The first rows are the empty suffixes, one per string."""

    bwt: (
        np.ndarray
    )  # 1-based rank of the symbol preceding the suffix; 0 if the suffix is a whole string.
    lcp: (
        np.ndarray
    )  # Length in bytes of the longest common prefix with the previous row's suffix.
    suffix: np.ndarray  # Start position of the suffix in the collection.


def rank_symbols(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct rows of a byte matrix and each input row's rank among them."""
    width = symbols.shape[1]
    alphabet, ranks = np.unique(
        np.ascontiguousarray(symbols).view(f"S{width}").ravel(), return_inverse=True
    )
    return alphabet.view(np.uint8).reshape(-1, width), ranks


def common_prefix_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the row-wise longest common prefix lengths of two byte matrices."""
    is_mismatch = left != right
    first_mismatch = is_mismatch.argmax(axis=1)
    return np.where(
        is_mismatch[np.arange(len(first_mismatch)), first_mismatch],
        first_mismatch,
        left.shape[1],
    )


def _read(filesystem: fs.FileSystem, name: str) -> Iterator[tuple[int, SuffixRows]]:
    """Yield ``(row_offset, block)`` for each block in a file."""
    row_offset = 0
    with filesystem.open_input_stream(name) as stream:
        for block in pa.ipc.open_stream(stream):
            yield row_offset, SuffixRows(
                *(values.to_numpy() for values in block.columns)
            )
            row_offset += len(block)


def _write(filesystem: fs.FileSystem, name: str, blocks: Iterable[SuffixRows]) -> None:
    with filesystem.open_output_stream(name) as stream, pa.ipc.new_stream(
        stream, _SCHEMA
    ) as writer:
        for block in blocks:
            n_chunks = -(-len(block.bwt) // _BLOCK_ROWS)
            for chunk in zip(*(np.array_split(values, n_chunks) for values in block)):
                writer.write_batch(pa.record_batch(list(chunk), schema=_SCHEMA))


def _find_occurrences(
    blocks: Iterable[tuple[int, SuffixRows]], is_target_symbol: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Find target symbols in the BWT, returning each match's row index, symbol and LCP with the previous match."""
    matches, running_min = [], _NO_BOUND
    for row_offset, block in blocks:
        match_indices = np.flatnonzero(is_target_symbol.take(block.bwt))
        minima = np.minimum.reduceat(
            np.append(block.lcp, np.int32(_NO_BOUND)), np.append(0, match_indices + 1)
        )
        minima[0] = min(minima[0], running_min)
        running_min = minima[-1]
        matches.append(
            (match_indices + row_offset, block.bwt[match_indices], minima[:-1])
        )
    return tuple(map(np.concatenate, zip(*matches)))


def _range_minima(
    values: np.ndarray, first: np.ndarray, last: np.ndarray
) -> np.ndarray:
    """Answer inclusive range minimum queries using a sparse table built one level at a time."""
    levels = np.frexp(last - first + 1)[1] - 1
    minima = np.empty(len(first), values.dtype)
    for level in range(levels.max(initial=-1) + 1):
        length = 1 << level
        query_indices = np.flatnonzero(levels == level)
        minima[query_indices] = np.minimum(
            values[first[query_indices]], values[last[query_indices] - length + 1]
        )
        values = np.minimum(values[:-length], values[length:])
    return minima


def _insert_rows(
    blocks: Iterable[tuple[int, SuffixRows]],
    positions: np.ndarray,
    new_rows: SuffixRows,
    successor_lcp: np.ndarray,
) -> Iterator[SuffixRows]:
    """Yield blocks with ``new_rows`` inserted at the ascending ``positions``, updating each successor row's LCP."""
    n_old_rows_before = positions - np.arange(len(positions))
    for row_offset, block in blocks:
        first, end = np.searchsorted(
            n_old_rows_before, [row_offset, row_offset + len(block.bwt)], "right"
        )
        local_positions = positions[first:end] - row_offset - first
        is_old = np.ones(len(block.bwt) + len(local_positions), bool)
        is_old[local_positions] = False
        merged_block = SuffixRows(*np.empty((3, len(is_old)), np.int32))
        for values, old_values, new_values in zip(merged_block, block, new_rows):
            values[is_old], values[local_positions] = old_values, new_values[first:end]
        predecessors = slice(
            *np.searchsorted(
                positions,
                [row_offset + first - 1, row_offset + first + len(is_old) - 1],
            )
        )
        merged_block.lcp[positions[predecessors] + 1 - row_offset - first] = (
            successor_lcp[predecessors]
        )
        yield merged_block


def build(
    symbols: np.ndarray, lengths: np.ndarray, filesystem: fs.FileSystem
) -> SuffixRows:
    """Sort the suffixes of the strings concatenated in ``symbols``, a byte matrix with one symbol per row.

    ``lengths`` gives each string's symbol count, at least 1. ``filesystem`` must point to an empty scratch directory.
    """
    alphabet, symbol_ranks = rank_symbols(symbols)
    offsets = sizes_to_offsets(lengths)
    preceding_symbols = np.roll(symbol_ranks + 1, 1)
    preceding_symbols[offsets[:-1]] = 0

    # Track each unfinished string's longest suffix so far: its row, start position and preceding symbol.
    rows, starts = np.arange(len(lengths)), offsets[1:]
    next_symbols = symbol_ranks[starts - 1] + 1
    bucket_sizes = np.zeros(len(alphabet) + 1, np.int64)
    bucket_sizes[0] = len(lengths)
    _write(filesystem, "0", [SuffixRows(next_symbols, np.zeros_like(rows), starts)])

    for pass_index in range(lengths.max()):
        is_target_symbol = np.zeros(len(bucket_sizes), bool)
        is_target_symbol[next_symbols] = True
        match_rows, match_symbols, match_lcp = _find_occurrences(
            _read(filesystem, str(pass_index)), is_target_symbol
        )
        active_indices = np.full(len(match_rows), -1)
        active_indices[np.searchsorted(match_rows, rows)] = np.arange(len(rows))

        # LF mapping: suffixes with the same first symbol are ordered by that symbol's occurrences in the BWT.
        sort_keys = np.sort(
            match_symbols.astype(np.int64) << 32 | np.arange(len(match_rows))
        )
        sort_order = sort_keys & 0xFFFFFFFF
        sorted_symbols = sort_keys >> 32
        positions = np.flatnonzero(active_indices[sort_order] >= 0)
        first_symbols, starts = (
            sorted_symbols[positions],
            starts[active_indices[sort_order[positions]]] - 1,
        )
        np.add.at(bucket_sizes, first_symbols, 1)
        bucket_ends = np.cumsum(bucket_sizes)
        rows = (
            bucket_ends[first_symbols]
            - bucket_sizes[first_symbols]
            + positions
            - np.searchsorted(sorted_symbols, first_symbols)
        )

        # If a neighbour has the same first symbol, the LCP is the symbol width plus the LCP of the remaining suffixes.
        neighbour_lcp = {}
        for direction in (-1, 1):
            neighbour_symbols = np.searchsorted(
                bucket_ends, rows + direction, "right"
            ) % len(bucket_ends)
            neighbour_lcp[direction] = common_prefix_lengths(
                alphabet[first_symbols - 1], alphabet[neighbour_symbols - 1]
            ) * (neighbour_symbols > 0)
            same_bucket = np.flatnonzero(neighbour_symbols == first_symbols)
            match_indices = sort_order[positions[same_bucket]]
            neighbour_indices = sort_order[positions[same_bucket] + direction]
            neighbour_lcp[direction][same_bucket] += _range_minima(
                match_lcp,
                np.minimum(match_indices, neighbour_indices) + 1,
                np.maximum(match_indices, neighbour_indices),
            )

        new_rows = SuffixRows(preceding_symbols[starts], neighbour_lcp[-1], starts)
        _write(
            filesystem,
            str(pass_index + 1),
            _insert_rows(
                _read(filesystem, str(pass_index)), rows, new_rows, neighbour_lcp[1]
            ),
        )
        filesystem.delete_file(str(pass_index))
        rows, starts, next_symbols = (
            values[new_rows.bwt > 0] for values in (rows, starts, new_rows.bwt)
        )

    return SuffixRows(
        *map(
            np.concatenate,
            zip(*(block for _, block in _read(filesystem, str(lengths.max())))),
        )
    )
