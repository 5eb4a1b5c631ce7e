"""Convert weekly time series to vectors on a shared weekly grid so their shapes can be compared."""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotrend.defaults import START_DATE
from cotrend.operators.cases import filter_valid_totals
from cotrend.sources.folders import materialize

MATRIX_BYTES = 32 << 20


@dataclass(frozen=True)
class Grid:
    """A range of ``weeks`` consecutive weeks starting on the Monday ``first_week``."""

    first_week: date
    weeks: int

    @classmethod
    def of_cases(cls, cases: DataFrame, start: date = START_DATE) -> "Grid":
        """Build a grid from the first full week after ``start`` to the last week in which any area has a total."""
        first_week = start + timedelta(7 - start.weekday())
        last_day = (
            filter_valid_totals(cases, start).agg(F.max("obs_date")).first()[0] or start
        )
        return cls(first_week, max((last_day - first_week).days // 7 + 1, 1))

    def series(self, weekly: DataFrame, key_col: str, value_col: str) -> DataFrame:
        """Return each series in sparse form: ``id``, week indices (``places``), non-zero ``values`` and ``total``."""
        week_idx = F.floor(F.datediff("week", F.lit(self.first_week)) / 7)
        points = weekly.select(
            F.col(key_col).alias("id"),
            week_idx.alias("places"),
            F.col(value_col).alias("values"),
        )
        grouped = points.filter(
            F.col("places").between(0, self.weeks - 1) & (F.col("values") != 0)
        ).groupBy("id")
        aggregated = grouped.agg(
            F.collect_list(F.struct("places", "values")).alias("points"),
            F.sum("values").alias("total"),
        )
        return aggregated.select("id", "points.places", "points.values", "total")

    def unit_curves(self, *series_dfs: DataFrame) -> list[DataFrame]:
        """Normalize each DataFrame of ``series`` to zero-mean, unit-norm curves, dropping constant series.

        Each result has the columns ``id`` and ``curve``. The dot product of two curves is their Pearson
        correlation over the whole grid. Weeks in which every series is 0 are collapsed into one
        dimension, weighted to preserve dot products and distances. An outlier date in the far future
        therefore adds one dimension rather than one for every week up to it.
        """
        series_dfs = [materialize(df) for df in series_dfs]
        week_indices = (
            reduce(DataFrame.union, series_dfs).select(F.explode("places")).distinct()
        )
        active_weeks = np.sort(week_indices.toArrow()[0].to_numpy())
        num_weeks = self.weeks
        weights = np.append(np.ones(len(active_weeks)), num_weeks - len(active_weeks))

        def normalize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_matrix_size(batches, len(weights)):
                curves = np.zeros((batch.num_rows, len(weights)))
                row_idx = np.repeat(
                    np.arange(batch.num_rows), batch["places"].value_lengths()
                )
                curves[
                    row_idx, np.searchsorted(active_weeks, batch["places"].flatten())
                ] = batch["values"].flatten()
                varying = np.ptp(curves[:, weights > 0], axis=1) > 0
                curves = (
                    curves[varying]
                    - curves[varying].sum(axis=1, keepdims=True) / num_weeks
                ) * np.sqrt(weights)
                curves /= np.linalg.norm(curves, axis=1, keepdims=True)
                yield pa.record_batch(
                    {
                        "id": batch["id"].filter(varying),
                        "curve": matrix_to_arrow(curves),
                    }
                )

        return [
            df.mapInArrow(normalize, "id bigint, curve array<double>")
            for df in series_dfs
        ]


def rows_per_matrix(num_columns: int) -> int:
    return max(MATRIX_BYTES // (8 * num_columns), 1)


def rebatch_by_matrix_size(
    batches: Iterator[pa.RecordBatch], num_columns: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that a matrix with ``num_columns`` values per row fits in ``MATRIX_BYTES``."""
    max_rows = rows_per_matrix(num_columns)
    for batch in batches:
        yield from (
            batch.slice(offset, max_rows)
            for offset in range(0, batch.num_rows, max_rows)
        )


def arrow_to_matrix(curves: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length arrays to a matrix with one row per array."""
    curves = curves.combine_chunks() if isinstance(curves, pa.ChunkedArray) else curves
    return curves.flatten().to_numpy().reshape(len(curves), -1)


def matrix_to_arrow(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow column with one array per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )
