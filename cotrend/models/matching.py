"""Approximate nearest-neighbour search between two sets of curves, by correlation.

Candidates are partitioned into cells around pivots sampled from them. A cell's radius gives an upper
bound on the correlation between a query and any of its members. Each query starts from its nearest
pivot and searches only the cells whose bound exceeds that score by more than the tolerance. The
tolerance therefore holds for every query, and each result is independent of the other queries.

Noisy queries are far from all pivots, so the bound prunes few cells. With a target recall below 1,
each query probes only its nearest cells. The number of probes is estimated by a brute-force search
on a sample of the queries.

Neighbouring cells are packed into blocks, and a query is shuffled once to each block that it needs.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotrend.models.curves import (
    arrow_to_matrix,
    rebatch_by_matrix_size,
    rows_per_matrix,
)
from cotrend.operators.skew import get_shuffle_partitions
from cotrend.sources.folders import materialize

CURVES_PER_BLOCK = 2_048
SAMPLE_QUERIES = 200


def _true_indices_per_row(mask: np.ndarray) -> pa.Array:
    """Return the column indices of the true values in each row of a boolean matrix."""
    return pa.ListArray.from_arrays(
        pa.array([0, *np.cumsum(mask.sum(axis=1))], pa.int32()), np.nonzero(mask)[1]
    )


@dataclass(frozen=True)
class CellIndex:
    """Search index holding a pivot matrix of bounded size and statistics for each pivot's cell.

    A cell's members occupy ``sizes`` consecutive positions starting at the offset ``first_seats``.
    Every ``block_size`` consecutive positions form a block.
    """

    pivot_ids: np.ndarray
    pivots: np.ndarray
    radii: np.ndarray
    first_seats: np.ndarray
    sizes: np.ndarray
    block_size: int

    def probes_needed(
        self,
        queries: DataFrame,
        indexed_candidates: DataFrame,
        tolerance: float,
        recall: float,
    ) -> int:
        """Estimate from a query sample how many nearest cells to probe to reach ``recall`` within ``tolerance``."""
        sample_table = queries.orderBy(F.xxhash64("id")).limit(SAMPLE_QUERIES).toArrow()
        if not len(sample_table):
            return 1
        sample = arrow_to_matrix(sample_table["curve"])

        def compute_max_per_query(
            value_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
        ) -> np.ndarray:
            """Return the maximum of ``value_fn(scores, pivots)`` over all candidates for each sampled query."""

            def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                for batch in rebatch_by_matrix_size(batches, max(sample.shape)):
                    values = value_fn(
                        arrow_to_matrix(batch["curve"]) @ sample.T,
                        self.pivots[batch["cell"]],
                    )
                    yield pa.record_batch(
                        {"query": np.arange(len(sample)), "value": values.max(axis=0)}
                    )

            maxima = (
                indexed_candidates.mapInArrow(scan, "query bigint, value double")
                .groupBy("query")
                .max("value")
            )
            return maxima.toArrow().sort_by("query")[1].to_numpy()

        thresholds = compute_max_per_query(lambda scores, _: scores) - tolerance
        pivot_scores = compute_max_per_query(
            lambda scores, pivots: np.where(scores >= thresholds, pivots @ sample.T, -1)
        )
        ranks = [
            np.sum(self.pivots @ query >= score - 1e-12)
            for query, score in zip(sample, pivot_scores)
        ]
        return int(np.quantile(ranks, recall, method="higher"))

    def plan(
        self, queries: DataFrame, tolerance: float, num_probes: int | None = None
    ) -> DataFrame:
        """Add each query's nearest pivot as ``match``, its ``score``, and the ``cells`` that could hold a better match.

        If ``num_probes`` is set, only that many nearest cells are considered. ``blocks`` lists the blocks
        containing the selected cells, and ``pairs`` counts the candidates in those cells.
        """
        first_blocks = self.first_seats // self.block_size
        last_blocks = (self.first_seats + self.sizes - 1) // self.block_size
        block_count = last_blocks.max() + 1

        def select_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_matrix_size(
                batches, max(*self.pivots.shape, block_count)
            ):
                scores = (arrow_to_matrix(batch["curve"]) @ self.pivots.T).clip(-1, 1)
                upper_bounds = np.cos(np.maximum(np.arccos(scores) - self.radii, 0))
                cell_mask = upper_bounds > scores.max(axis=1, keepdims=True) + tolerance
                if num_probes:
                    cell_mask &= (
                        scores
                        >= np.partition(scores, -num_probes, axis=1)[:, [-num_probes]]
                    )
                block_mask = np.zeros((block_count, batch.num_rows), bool)
                for first, last, query_mask in zip(
                    first_blocks, last_blocks, cell_mask.T
                ):
                    block_mask[first : last + 1] |= query_mask
                initial_match = {
                    "match": self.pivot_ids[scores.argmax(axis=1)],
                    "score": scores.max(axis=1),
                }
                search_plan = {
                    "cells": _true_indices_per_row(cell_mask),
                    "blocks": _true_indices_per_row(block_mask.T),
                    "pairs": cell_mask @ self.sizes,
                }
                yield pa.record_batch(
                    {
                        "id": batch["id"],
                        "curve": batch["curve"],
                        **initial_match,
                        **search_plan,
                    }
                )

        plan_schema = "match bigint, score double, cells array<bigint>, blocks array<bigint>, pairs bigint"
        return queries.mapInArrow(
            select_cells, f"id bigint, curve array<double>, {plan_schema}"
        )


def build_curve_index(
    candidates: DataFrame, curves_per_block: int = CURVES_PER_BLOCK
) -> tuple[CellIndex, DataFrame]:
    """Build the search index and return it along with the curves, each assigned a ``cell`` and ``block``.

    ``candidates`` must be a materialized, non-empty DataFrame of unit curves.
    """
    num_curves, num_dims = candidates.agg(F.count("*"), F.max(F.size("curve"))).first()
    sample_table = (
        candidates.orderBy(F.xxhash64("id"))
        .limit(min(2 * math.isqrt(num_curves), rows_per_matrix(num_dims)))
        .toArrow()
    )
    pivots = arrow_to_matrix(sample_table["curve"])

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_matrix_size(batches, max(pivots.shape)):
            scores = arrow_to_matrix(batch["curve"]) @ pivots.T
            cell_and_angle = scores.argmax(axis=1), np.arccos(
                scores.max(axis=1).clip(-1, 1)
            )
            yield pa.record_batch(
                [*batch.columns, *cell_and_angle], ["id", "curve", "cell", "angle"]
            )

    assigned = materialize(
        candidates.mapInArrow(
            assign_cells, "id bigint, curve array<double>, cell bigint, angle double"
        )
    )
    cell_stats = (
        assigned.groupBy("cell")
        .agg(F.count("*"), F.max("angle"))
        .toArrow()
        .sort_by("cell")
    )
    landmarks = pivots[: math.isqrt(len(pivots))]
    cell_order = np.argsort(
        (pivots[cell_stats["cell"]] @ landmarks.T).argmax(axis=1), kind="stable"
    )
    cells, sizes, radii = (
        column.to_numpy()[cell_order] for column in cell_stats.columns
    )
    block_size = min(curves_per_block, rows_per_matrix(num_dims))
    offsets = np.cumsum(sizes) - sizes
    index = CellIndex(
        sample_table["id"].to_numpy()[cells],
        pivots[cells],
        radii,
        offsets,
        sizes,
        block_size,
    )

    cell_layout = candidates.sparkSession.createDataFrame(
        pa.table(
            {
                "cell": cells,
                "place": np.arange(len(cells)),
                "first_seat": offsets,
                "size": sizes,
            }
        )
    )
    block = F.expr(f"(first_seat + pmod(xxhash64(id), size)) DIV {block_size}")
    indexed_candidates = assigned.join(F.broadcast(cell_layout), "cell")
    return index, indexed_candidates.select(
        "id", "curve", F.col("place").alias("cell"), block.alias("block")
    )


def _find_best_matches_in_tile(tile: pa.Table) -> pa.Table:
    """Return each query's best match in each cell that it probes within the tile."""
    tile = tile.sort_by("id")
    ids = tile["id"].to_numpy()
    curves = arrow_to_matrix(tile["curve"])
    is_query = tile["is_query"].to_numpy()
    row_idx = pc.list_parent_indices(tile["cells"]).to_numpy()
    cells = pc.list_flatten(tile["cells"]).to_numpy()
    matches = [pa.table({"id": ids[:0], "match": ids[:0], "score": np.zeros(0)})]
    for cell in np.unique(cells[~is_query[row_idx]]):
        cell_rows = row_idx[cells == cell]
        query_rows = cell_rows[is_query[cell_rows]]
        candidate_rows = cell_rows[~is_query[cell_rows]]
        scores = curves[query_rows] @ curves[candidate_rows].T
        best = {
            "match": ids[candidate_rows[scores.argmax(axis=1)]],
            "score": scores.max(axis=1).clip(-1, 1),
        }
        matches.append(pa.table({"id": ids[query_rows], **best}))
    return pa.concat_tables(matches)


def find_best_matches(
    queries: DataFrame,
    candidates: DataFrame,
    tolerance: float = 0.05,
    curves_per_block: int = CURVES_PER_BLOCK,
    recall: float = 1.0,
) -> DataFrame:
    """Find a ``match`` in ``candidates`` for each unit curve in ``queries``, with its exact ``correlation_coeff``.

    The coefficient is within ``tolerance`` of the best over all candidates. This holds for every query,
    or, if ``recall`` is below 1, for that fraction of a sample of ``SAMPLE_QUERIES`` queries.
    """
    candidates = materialize(candidates)
    if candidates.isEmpty():
        return candidates.selectExpr("id", "id AS match", "0d AS correlation_coeff")
    index, indexed_candidates = build_curve_index(candidates, curves_per_block)
    num_probes = (
        index.probes_needed(queries, indexed_candidates, tolerance, recall)
        if recall < 1
        else None
    )
    search_plan = materialize(index.plan(queries, tolerance, num_probes))

    # To limit skew, split blocks with many queries into tiles and replicate their candidates to each tile.
    block_queries = search_plan.select(
        "id", "curve", "cells", F.explode("blocks").alias("block")
    )
    tile_counts = block_queries.groupBy("block").agg(
        F.ceil(F.count("*") / index.block_size).alias("tiles")
    )
    block_candidates = indexed_candidates.select(
        "id", "curve", F.array("cell"), "block", F.lit(False)
    )
    combined = block_queries.withColumn("is_query", F.lit(True)).union(block_candidates)
    tile = F.explode(
        F.expr("if(is_query, array(pmod(xxhash64(id), tiles)), sequence(0, tiles - 1))")
    )
    tiles = combined.join(tile_counts, "block").withColumn("tile", tile)
    tiles = tiles.repartition(get_shuffle_partitions(combined), "block", "tile")
    tile_matches = tiles.groupBy("block", "tile").applyInArrow(
        _find_best_matches_in_tile, "id bigint, match bigint, score double"
    )
    all_matches = tile_matches.union(search_plan.select(*tile_matches.columns))
    best = all_matches.groupBy("id").agg(
        F.max(F.struct("score", "match")).alias("best")
    )
    return best.select(
        "id", "best.match", F.col("best.score").alias("correlation_coeff")
    )
