"""Correlations between the case curves of areas in the same province.

A province's correlation matrix is computed in tiles of bounded size. Each area's curve is shuffled as a
single array, once per tile that needs it. This distributes large provinces across many tasks and avoids
a self-join on the weekly rows.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from cotrend.operators.components import find_connected_components
from cotrend.operators.skew import salted_join, get_shuffle_partitions
from cotrend.operators.weekly import WEEKLY_CASES_COL
from cotrend.sources.folders import materialize

AREAS_PER_BLOCK = 256
MIN_SHARED_WEEKS = 26


def _group_into_tiles(
    weekly_cases: DataFrame, areas: DataFrame, areas_per_block: int
) -> GroupedData:
    """Hash-partition each province's areas into blocks and group their curves into one tile per block pair."""
    area_provinces = areas.where("province_id IS NOT NULL").select(
        "area_id", "province_id"
    )
    block_counts = area_provinces.groupBy("province_id").agg(
        F.ceil(F.count("*") / areas_per_block).alias("blocks")
    )
    curves = weekly_cases.groupBy("area_id").agg(
        F.floor(F.unix_date(F.min("week")) / 7).alias("first_week"),
        F.sort_array(F.collect_list(F.struct("week", WEEKLY_CASES_COL)))[
            WEEKLY_CASES_COL
        ].alias("curve"),
    )
    tiled_curves = (
        curves.join(
            salted_join(area_provinces, block_counts, ["province_id"], ["area_id"]),
            "area_id",
        )
        .selectExpr(
            "*",
            "pmod(xxhash64(area_id), blocks) AS block",
            "explode(sequence(0, blocks - 1)) AS other",
        )
        .selectExpr(
            "*",
            "least(block, other) AS row_block",
            "greatest(block, other) AS column_block",
        )
    )
    tile_keys = ["province_id", "row_block", "column_block"]
    return tiled_curves.repartition(
        get_shuffle_partitions(weekly_cases), *tile_keys
    ).groupBy(*tile_keys)


def _iter_correlation_rows(
    tile: pa.Table, min_weeks: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each row-block area's index, peer indices, shared week counts and correlations (NaN if undefined)."""
    curves = tile["curve"].to_numpy()
    starts = tile["first_week"].to_numpy()
    ends = starts + np.array([len(curve) for curve in curves])
    if len(curves) < 2:
        return
    # Trim leading and trailing weeks covered by only one area, since no pair shares them.
    week_grid = np.arange(np.partition(starts, 1)[1], np.partition(ends, -2)[-2])
    has_data = (week_grid >= starts[:, None]) & (week_grid < ends[:, None])
    values = np.array(
        [
            curve.take(week_grid - start, mode="clip")
            for curve, start in zip(curves, starts)
        ],
        float,
    )
    in_row_block, in_column_block = (
        tile["block"].to_numpy() == tile[axis].to_numpy()
        for axis in ("row_block", "column_block")
    )
    for index in np.flatnonzero(in_row_block):
        in_column_block[index] = False
        shared_weeks = np.minimum(ends, ends[index]) - np.maximum(starts, starts[index])
        peers = np.flatnonzero(in_column_block & (shared_weeks >= min_weeks))
        overlap_mask = has_data[peers] & has_data[index]
        x = values[index] * overlap_mask
        y = values[peers] * overlap_mask
        for series in (x, y):
            series -= (series.sum(axis=1) / shared_weeks[peers])[:, None] * overlap_mask
        scale = np.sqrt(np.vecdot(x, x) * np.vecdot(y, y))
        yield index, peers, shared_weeks[peers], (
            np.vecdot(x, y) / np.where(scale > 0, scale, np.nan)
        ).clip(-1, 1)


def compute_pairwise_correlations(
    weekly_cases: DataFrame,
    areas: DataFrame,
    min_weeks: int = MIN_SHARED_WEEKS,
    areas_per_block: int = AREAS_PER_BLOCK,
) -> DataFrame:
    """Compute each province's correlation matrix from ``case_weeks`` output, using the weeks each area pair shares."""

    def correlate_tile(tile: pa.Table) -> pa.Table:
        ids = tile["area_id"].to_numpy()
        rows = [
            (
                np.minimum(ids[index], ids[peers]),
                np.maximum(ids[index], ids[peers]),
                shared_weeks,
                coefficients,
            )
            for index, peers, shared_weeks, coefficients in _iter_correlation_rows(
                tile, min_weeks
            )
        ]
        area_a, area_b, shared_weeks, coefficients = (
            map(np.concatenate, zip(*rows)) if rows else [ids[:0]] * 4
        )
        return pa.table(
            {
                "area_a": area_a,
                "area_b": area_b,
                "province_id": pa.repeat(tile["province_id"][0], len(shared_weeks)),
                "weeks": shared_weeks.astype(np.int32),
                "correlation_coeff": pa.array(
                    coefficients.astype(float), from_pandas=True
                ),
            }
        )

    schema = "area_a bigint, area_b bigint, province_id bigint, weeks int, correlation_coeff double"
    return _group_into_tiles(weekly_cases, areas, areas_per_block).applyInArrow(
        correlate_tile, schema
    )


def find_comovement_groups(
    weekly_cases: DataFrame,
    areas: DataFrame,
    threshold: float = 0.9,
    min_weeks: int = MIN_SHARED_WEEKS,
    areas_per_block: int = AREAS_PER_BLOCK,
) -> DataFrame:
    """Group areas into connected components, linking pairs whose correlation is at least ``threshold``.

    Each tile merges components locally and emits at most one edge per area, which avoids emitting every pair.
    """

    def find_local_components(tile: pa.Table) -> pa.Table:
        ids = tile["area_id"].to_numpy()
        group_ids = ids.copy()
        for index, peers, _, coefficients in _iter_correlation_rows(tile, min_weeks):
            groups_to_merge = group_ids[
                np.append(peers[coefficients.round(9) >= threshold], index)
            ]
            group_ids[np.isin(group_ids, groups_to_merge)] = groups_to_merge.min()
        return pa.table(
            {"node": ids[group_ids < ids], "parent": group_ids[group_ids < ids]}
        )

    edges = _group_into_tiles(weekly_cases, areas, areas_per_block).applyInArrow(
        find_local_components, "node bigint, parent bigint"
    )
    roots = find_connected_components(edges).withColumnRenamed("node", "area_id")
    areas_with_roots = areas.join(roots, "area_id", "left")
    area_groups = materialize(
        areas_with_roots.selectExpr("area_id", "coalesce(parent, area_id) AS group_id")
    )
    group_sizes = area_groups.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return salted_join(area_groups, group_sizes, ["group_id"], ["area_id"]).select(
        "area_id", "group_id", "group_size"
    )
