"""Arrow and NumPy helpers for the work inside a task."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf


def iter_text_slices(texts: pa.Array, slice_bytes: int) -> Iterator[slice]:
    """Cut a batch into runs of whole texts, each no larger than ``slice_bytes`` plus one text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    cuts = [
        0,
        *(np.flatnonzero(np.diff(np.cumsum(sizes) // slice_bytes)) + 1).tolist(),
        len(texts),
    ]
    return map(slice, cuts, cuts[1:])


def text_udf(
    function: Callable[..., pa.Array], returns: str, slice_bytes: int = 1 << 20
) -> Callable[..., Column]:
    """A column function that hands ``function`` Arrow arrays, of which the first holds a bounded amount of text."""

    def by_slice(*arrays: pa.Array) -> pa.Array:
        parts = iter_text_slices(arrays[0], slice_bytes)
        return pa.concat_arrays(
            [function(*(array[part] for array in arrays)) for part in parts]
        )

    # The mark only stops the optimiser from running the function again for a filter on its result.
    return arrow_udf(by_slice, returns).asNondeterministic()


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, n_rows: int
) -> Iterator[pa.RecordBatch]:
    """Recut batches that are sorted by an integer ``key`` to about ``n_rows`` rows, never inside a group."""
    pending = None
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        keys = pending[key].to_numpy()
        while len(keys) > n_rows and (
            cut := np.searchsorted(keys, keys[n_rows - 1], "right")
        ) < len(keys):
            yield pending[:cut]
            pending, keys = pending[cut:], keys[cut:]
    if pending is not None and len(pending):
        yield pending


def sizes_to_offsets(sizes: Iterable[int]) -> np.ndarray:
    """Where each of several things begins when they are laid end to end, and lastly where they end."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The integers of several ranges, one range after the other."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_true_runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and exclusive ends of the runs of true values."""
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return edges[::2], edges[1::2]


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct integers in order; several times quicker than ``np.unique``, which hashes them."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def build_normalisation_table(separators: Iterable[int]) -> bytes:
    """A byte translation that lowers A-Z and turns the given bytes into spaces."""
    separators = bytes(separators)
    return bytes.maketrans(separators, b" " * len(separators)).lower()


@dataclass(frozen=True)
class Words:
    """The words of several texts, which lie in ``joined`` with a line break after each."""

    joined: bytes
    text_starts: np.ndarray
    first_words: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    folded: pa.Array

    @classmethod
    def of(cls, texts: pa.Array, translation: bytes) -> "Words":
        """Split texts at the bytes that ``translation`` makes spaces."""
        parts = texts.cast(pa.large_binary()).to_pylist()
        joined = b"\n".join([*parts, b""])
        text_starts = sizes_to_offsets([len(part) + 1 for part in parts])
        translated = joined.translate(translation)
        starts, ends = find_true_runs(np.frombuffer(translated, np.uint8) != ord(" "))
        buffers = [
            None,
            pa.py_buffer(sizes_to_offsets(ends - starts)),
            pa.py_buffer(translated.translate(None, b" ")),
        ]
        folded = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)
        return cls(
            joined,
            text_starts,
            np.searchsorted(starts, text_starts),
            starts,
            ends,
            folded,
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.first_words)

    def text_of(self, word_nos: np.ndarray) -> np.ndarray:
        """The text in which each of these words stands."""
        return np.searchsorted(self.first_words, word_nos, "right") - 1
