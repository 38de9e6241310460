"""Apply a small numerical model to a large number of series.

Spark packs and distributes the series. Each task then fits a whole batch with vectorised NumPy operations,
so Python loops over months but never over series.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from barograph.operators.reshape import pack_series

# A model takes values[series, month, input], with NaN for missing values and padding, and each series'
# length. It returns results[series, month, output]; a series' results must not depend on other series.
Model = Callable[[np.ndarray, np.ndarray], np.ndarray]

# Target number of series-months per model call, including padding.
_CELLS_PER_CALL = 200_000


def _batch_by_length(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Yield batches of series indices, longest series first, sized to keep each padded array small."""
    remaining = np.argsort(-lengths, kind="stable")
    while len(remaining):
        n_series = max(1, _CELLS_PER_CALL // lengths[remaining[0]])
        yield remaining[:n_series]
        remaining = remaining[n_series:]


def apply_to_packed(
    model: Model, values: np.ndarray, lengths: np.ndarray, n_outputs: int
) -> np.ndarray:
    """Apply a model to the concatenated series in ``values`` and return its results in the same layout."""
    results = np.empty((len(values), n_outputs))
    offsets = np.cumsum(lengths) - lengths
    for series_indices in _batch_by_length(lengths):
        steps = np.arange(lengths[series_indices[0]])
        in_bounds = steps < lengths[series_indices, None]
        row_indices = (offsets[series_indices, None] + steps)[in_bounds]
        padded = np.full((*in_bounds.shape, values.shape[1]), np.nan)
        padded[in_bounds] = values[row_indices]
        results[row_indices] = model(padded, lengths[series_indices])[in_bounds]
    return results


def map_series(
    df: DataFrame,
    keys: Sequence[str],
    inputs: Sequence[str],
    model: Model,
    outputs: Sequence[str],
    kept: Sequence[str] = (),
) -> DataFrame:
    """Apply a model to each series in ``df``, which must have one row per series and month.

    Returns ``keys``, ``date``, ``inputs``, the passthrough columns in ``kept``, and the model's ``outputs``
    (with NaN converted to null).
    """
    keys, inputs, outputs = list(keys), list(inputs), list(outputs)
    input_schema = df.select(*keys, "date", *inputs, *kept).schema.toNullable()
    output_schema = StructType(
        [*input_schema, *(StructField(name, DoubleType()) for name in outputs)]
    )
    column_names = output_schema.names

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = batch["points"]
            points, parent_indices = packed.flatten(), packed.value_parent_indices()
            values = np.column_stack(
                [points.field(name).to_numpy(zero_copy_only=False) for name in inputs]
            )
            results = apply_to_packed(
                model, values, packed.value_lengths().to_numpy(), len(outputs)
            )
            columns = [
                *(batch[key].take(parent_indices) for key in keys),
                *points.flatten(),
                *(pa.array(result, from_pandas=True) for result in results.T),
            ]
            yield pa.record_batch(columns, names=column_names)

    return pack_series(df, keys, [*inputs, *kept]).mapInArrow(
        process_partition, output_schema
    )
