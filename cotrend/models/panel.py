"""Two-way fixed effects regression of scent complaints on local case incidence.

Each category is fitted by least squares with product and week fixed effects. Demeaning by product
absorbs the product effects. The week effects are then solved from a linear system with one row per
week, regardless of the number of products and reviews.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cotrend.models.odds import LOG_INCIDENCE, aggregate_weekly_product_counts
from cotrend.operators.reviews import REVIEW_COUNT_COL, FLAGGED_COUNT_COL
from cotrend.operators.skew import salted_join
from cotrend.sources.folders import materialize

# Below this variance, the predictor is collinear with the fixed effects and its slope is not identified.
MIN_RESIDUAL_VARIANCE = 1e-9


def _demean_by_product(value: Column) -> Column:
    product_window = Window.partitionBy("product_id")
    return value - F.sum(F.col("n") * value).over(product_window) / F.sum("n").over(
        product_window
    )


def _compute_week_pair_weights(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's partial weight (``link``) for each pair of weeks, from the products reviewed in both."""
    for batch in batches:
        for category in batch["category"].unique():
            histories = batch["cells"].filter(pc.equal(batch["category"], category))
            product_weeks = histories.flatten()
            weeks, week_idx = np.unique(
                product_weeks.field("week").to_numpy(zero_copy_only=False),
                return_inverse=True,
            )
            counts = np.zeros((len(histories), len(weeks)))
            counts[pc.list_parent_indices(histories), week_idx] = product_weeks.field(
                "n"
            )
            weights = counts.T @ (counts / counts.sum(axis=1, keepdims=True))
            row_idx, col_idx = np.nonzero(np.triu(weights, 1))
            columns = (
                pa.repeat(category, len(row_idx)),
                weeks[row_idx],
                weeks[col_idx],
                weights[row_idx, col_idx],
            )
            yield pa.record_batch(list(columns), ["category", "week", "other", "link"])


def _solve_week_effects(system: pa.Table) -> pa.Table:
    """Solve for one category's week effects, given rows of week-pair weights and of weekly ``x`` and ``y`` totals."""
    weights = system.filter(pc.field("other").is_valid())
    totals = system.filter(pc.field("other").is_null())
    laplacian = np.zeros((len(totals), len(totals)))
    row_idx, col_idx = (
        pc.index_in(weights[name], totals["week"]).to_numpy()
        for name in ("week", "other")
    )
    laplacian[row_idx, col_idx] = laplacian[col_idx, row_idx] = -weights[
        "link"
    ].to_numpy()
    np.fill_diagonal(laplacian, -laplacian.sum(axis=1))
    effects = np.linalg.lstsq(laplacian, np.column_stack([totals["x"], totals["y"]]))[0]
    return pa.table(
        [totals["category"], totals["week"], *effects.T],
        ["category", "week", "week_x", "week_y"],
    )


def estimate_case_effects(
    counts: DataFrame, incidence: DataFrame, products: DataFrame
) -> DataFrame:
    """Estimate, per category, the ``slope`` of the probability of a flagged review on ``ln(1 + cases_per_100k)``.

    ``std_error`` is clustered by product, without a small-sample correction.
    """
    rates = incidence.filter("cases_per_100k IS NOT NULL").selectExpr(
        "area_id", "week", f"{LOG_INCIDENCE} AS x"
    )
    weekly_counts = materialize(
        aggregate_weekly_product_counts(counts, products).filter(
            F.col(REVIEW_COUNT_COL) > 0
        )
    )
    panel = salted_join(weekly_counts, rates, ["area_id", "week"], ["product_id"])
    panel = panel.selectExpr(
        "category",
        "product_id",
        "week",
        f"{REVIEW_COUNT_COL} AS n",
        "x",
        f"{FLAGGED_COUNT_COL} / {REVIEW_COUNT_COL} AS y",
    )
    panel = materialize(
        panel.withColumns({name: _demean_by_product(F.col(name)) for name in "xy"})
    )

    histories = panel.groupBy("category", "product_id").agg(
        F.collect_list(F.struct("week", "n")).alias("cells")
    )
    weights = histories.mapInArrow(
        _compute_week_pair_weights,
        "category string, week date, other date, link double",
    )
    weights = weights.groupBy("category", "week", "other").agg(
        F.sum("link").alias("link")
    )
    totals = panel.groupBy("category", "week").agg(
        F.expr("sum(n * x) AS x"), F.expr("sum(n * y) AS y")
    )
    systems = weights.unionByName(totals, allowMissingColumns=True).groupBy("category")
    effects = materialize(
        systems.applyInArrow(
            _solve_week_effects,
            "category string, week date, week_x double, week_y double",
        )
    )

    residuals = salted_join(panel, effects, ["category", "week"], ["product_id"])
    residuals = residuals.withColumns(
        {name: _demean_by_product(F.col(name) - F.col(f"week_{name}")) for name in "xy"}
    )
    moments = residuals.groupBy("category", "product_id").agg(
        F.expr("sum(n * x * x) AS xx"), F.expr("sum(n * x * y) AS xy")
    )
    slope = F.try_divide(F.sum("xy"), F.sum("xx"))
    squared_scores = (
        F.expr("sum(xy * xy)")
        - 2 * slope * F.expr("sum(xy * xx)")
        + slope**2 * F.expr("sum(xx * xx)")
    )
    fits = moments.groupBy("category").agg(
        F.count("*").alias("num_products"),
        F.sum("xx").alias("xx"),
        slope.alias("slope"),
        F.try_divide(F.sqrt(F.greatest(squared_scores, F.lit(0))), F.sum("xx")).alias(
            "std_error"
        ),
    )
    sample_sizes = panel.groupBy("category").agg(
        F.count_distinct("week").cast("int").alias("weeks"), F.sum("n").alias("n")
    )
    is_identified = F.col("xx") / F.col("n") >= MIN_RESIDUAL_VARIANCE
    estimates = [
        F.when(is_identified, F.col(name)).alias(name)
        for name in ("slope", "std_error")
    ]
    return fits.join(sample_sizes, "category").select(
        "category", "num_products", "weeks", *estimates
    )
