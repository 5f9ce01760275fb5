"""Process feature columns as NumPy matrices, one Arrow batch at a time."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from memowatch.functions.fragments import double_array


def build_input_array(columns: Sequence[str]) -> Column:
    """Combine ``columns`` into a single array of doubles."""
    return expr(double_array(f"`{name}`" for name in columns))


def to_matrix(arrays: pa.Array, num_columns: int) -> np.ndarray:
    """Convert a batch of :func:`build_input_array` values to a matrix with one row per array."""
    return arrays.flatten().to_numpy().reshape(len(arrays), num_columns)


def sum_batch_statistic(
    df: DataFrame, columns: Sequence[str], statistic: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum a fixed-shape ``statistic`` over all batches of ``df``, collecting only the total to the driver.

    Each matrix passed to ``statistic`` has an intercept column of ones, followed by ``columns``.
    """
    total = statistic(np.zeros((0, len(columns) + 1)))

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matrices = (
            np.insert(to_matrix(batch["row"], len(columns)), 0, 1.0, axis=1)
            for batch in batches
        )
        yield pa.record_batch(
            {
                "cell": np.arange(total.size),
                "value": sum(map(statistic, matrices), total).ravel(),
            }
        )

    partial_sums = df.select(build_input_array(columns).alias("row")).mapInArrow(
        sum_partition, "cell long, value double"
    )
    for flat_index, value in partial_sums.groupBy("cell").sum("value").collect():
        total.flat[flat_index] = value
    return total
