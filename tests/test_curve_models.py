"""Tests for clustering, matching and grouping of weekly curves."""

import itertools
import random
from datetime import timedelta

import numpy as np
import pytest

from cotrend.models import clusters
from cotrend.models.clusters import cluster_curves
from cotrend.models.curves import Grid
from cotrend.models.matching import find_best_matches, build_curve_index
from cotrend.operators import neighbours
from cotrend.operators.components import find_connected_components
from cotrend.plans import cases_sql, models, shared_sql
from cotrend.plans.shared import case_weeks
from cotrend.sources.inputs import Inputs
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    day,
    create_df,
    query_rows,
)

FIRST_WEEK = day("2020-01-06")


def standardize_curves(curves: dict) -> dict:
    return {
        key: (curve - curve.mean()) / curve.std()
        for key, curve in curves.items()
        if np.ptp(curve)
    }


def load_standardized_curves(data_dir: str) -> tuple[dict, dict]:
    """Return standardized curves for areas and for products with at least 20 flagged reviews."""
    new_cases = [
        (area, obs_date, count)
        for area, obs_date, _, count, _ in query_rows(
            data_dir, shared_sql.DAILY_NEW_CASES
        )
    ]
    flagged_counts = [
        (product, obs_date, count)
        for product, obs_date, _, count in query_rows(
            data_dir, shared_sql.DAILY_KEYWORD_COUNTS
        )
    ]
    num_weeks = max(
        ((obs_date - FIRST_WEEK).days // 7 + 1 for _, obs_date, _ in new_cases),
        default=0,
    )
    areas, products = {}, {}
    for curves, rows in ((areas, new_cases), (products, flagged_counts)):
        for key, obs_date, value in rows:
            if 0 <= (obs_date - FIRST_WEEK).days < 7 * num_weeks:
                curves.setdefault(key, np.zeros(num_weeks))[
                    (obs_date - FIRST_WEEK).days // 7
                ] += value
    return standardize_curves(areas), standardize_curves(
        {key: curve for key, curve in products.items() if curve.sum() >= 20}
    )


def create_unit_curves_df(spark, curves: dict):
    rows = [
        (key, (curve / np.linalg.norm(curve)).tolist()) for key, curve in curves.items()
    ]
    return spark.createDataFrame(rows, "id bigint, curve array<double>")


def validate_clustering_and_get_cost(result: list, curves: dict) -> float:
    """Assert that ``result`` is a converged clustering with correct squared distances, and return their sum."""
    assert sorted(row[0] for row in result) == sorted(curves)
    members = {
        row.cluster_id: [
            other[0] for other in result if other.cluster_id == row.cluster_id
        ]
        for row in result
    }
    assert all(cluster_id == min(ids) for cluster_id, ids in members.items())
    assert len(members) == min(
        6, len({tuple(curve.round(6)) for curve in curves.values()})
    )
    centroids = {
        cluster_id: np.mean([curves[key] for key in ids], axis=0)
        for cluster_id, ids in members.items()
    }
    num_converged = 0
    for key, cluster_id, distance in result:
        distances = {
            other: np.square(curves[key] - centroid).sum()
            for other, centroid in centroids.items()
        }
        assert distance == pytest.approx(distances[cluster_id], abs=1e-9)
        num_converged += distance <= min(distances.values()) + 1e-9
    assert num_converged >= 0.95 * len(result)
    return sum(row.distance for row in result)


def compute_clustering_cost(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        np.square(points[labels == label] - points[labels == label].mean(axis=0)).sum()
        for label in set(labels)
    )


def compute_ward_cost(points: np.ndarray) -> float:
    """Return the cost of six clusters found by Ward linkage, as an independent baseline for k-means."""
    labels = np.arange(len(points))
    while len(set(labels)) > 6:
        cluster_ids, sizes = np.unique(labels, return_counts=True)
        centroids = np.array(
            [points[labels == cluster_id].mean(axis=0) for cluster_id in cluster_ids]
        )
        merge_costs = np.square(centroids[:, None] - centroids).sum(axis=2) / (
            1 / sizes[:, None] + 1 / sizes
        )
        np.fill_diagonal(merge_costs, np.inf)
        target_index, source_index = np.unravel_index(
            merge_costs.argmin(), merge_costs.shape
        )
        labels[labels == cluster_ids[source_index]] = cluster_ids[target_index]
    return compute_clustering_cost(points, labels)


def test_area_clusters(spark, data_dir):
    areas, _ = load_standardized_curves(data_dir)
    result = models.area_curve_clusters(spark, data_dir).collect()
    assert (
        validate_clustering_and_get_cost(result, areas)
        <= 1.05 * compute_ward_cost(np.array(list(areas.values()))) + 1e-9
    )
    assert_rows_equal(models.area_curve_clusters(spark, data_dir), result)


def test_clustering_small_noisy_dataset_is_no_worse_than_ward(spark):
    rng = np.random.default_rng(8)
    points = np.sin(np.arange(110) / 6) + rng.normal(size=(30, 110)) * rng.choice(
        [0.3, 1, 5], size=(30, 1)
    )
    curves = standardize_curves(dict(enumerate(points)))
    cost = validate_clustering_and_get_cost(
        cluster_curves(create_unit_curves_df(spark, curves)).collect(), curves
    )
    assert cost <= compute_ward_cost(np.array(list(curves.values()))) + 1e-9


def test_clustering_refines_initial_centroids(spark):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(6, 20))
    labels = rng.integers(6, size=600)
    points = centroids[labels] + rng.normal(size=(600, 20))
    points[:200], labels[:200] = points[0], labels[0]
    curves = standardize_curves(dict(enumerate(points)))
    result = cluster_curves(
        create_unit_curves_df(spark, curves), draws_per_pass=15
    ).collect()
    assert validate_clustering_and_get_cost(
        result, curves
    ) <= 1.1 * compute_clustering_cost(np.array(list(curves.values())), labels)


@pytest.mark.parametrize("first_id", [0, 100_000, 7_000_003])
def test_rare_shape_forms_separate_cluster_regardless_of_ids(spark, first_id):
    rng = np.random.default_rng(9)
    labels = np.append(np.arange(30_000) % 5, [5] * 6)
    points = rng.normal(size=(6, 30))[labels] + rng.normal(
        scale=0.01, size=(len(labels), 30)
    )
    curves = standardize_curves(dict(enumerate(points, first_id)))
    distances = (
        cluster_curves(create_unit_curves_df(spark, curves))
        .toArrow()["distance"]
        .to_numpy()
    )
    assert distances.sum() == pytest.approx(
        compute_clustering_cost(np.array(list(curves.values())), labels)
    )


def test_clustering_warns_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(clusters, "MAX_PASSES", 1)
    curves = standardize_curves(
        dict(enumerate(np.random.default_rng(1).normal(size=(200, 8))))
    )
    with pytest.warns(RuntimeWarning, match="not settled"):
        cluster_curves(create_unit_curves_df(spark, curves), draws_per_pass=2)


def test_far_future_week_adds_one_dimension_and_preserves_correlation(spark):
    num_weeks = 400_000
    dense = np.zeros((2, num_weeks))
    dense[0, [0, 1, num_weeks - 1]], dense[1, [1, 2]] = (3, 5, 2), (4, -1)
    rows = [
        (key, FIRST_WEEK + timedelta(7 * week), int(dense[key, week]))
        for key, week in np.argwhere(dense).tolist()
    ]
    grid = Grid(FIRST_WEEK, num_weeks)
    [curves_df] = grid.unit_curves(
        grid.series(
            create_df(spark, "key bigint, week date, value bigint", rows),
            "key",
            "value",
        )
    )
    curve_a, curve_b = (np.array(row.curve) for row in curves_df.collect())
    assert len(curve_a) == 5 and curve_a @ curve_b == pytest.approx(
        np.corrcoef(dense)[0, 1], abs=1e-12
    )


def test_scaled_copies_of_a_curve_share_a_cluster(spark):
    curves = standardize_curves(
        {key: np.array([0.0, 1, 7 if key % 2 else 2]) * (key + 1) for key in range(9)}
    )
    assert_rows_equal(
        cluster_curves(create_unit_curves_df(spark, curves)),
        [(key, key % 2, 0.0) for key in range(9)],
    )


def assert_good_matches(
    result: list, queries: dict, candidates: dict, share: float = 1
) -> None:
    assert sorted(row[0] for row in result) == sorted(queries if candidates else [])
    candidate_matrix = np.array(list(candidates.values()))
    num_within_tolerance = 0
    for query_id, match_id, coefficient in result:
        assert coefficient == pytest.approx(
            np.mean(queries[query_id] * candidates[match_id]), abs=1e-9
        )
        num_within_tolerance += (
            coefficient
            >= (candidate_matrix * queries[query_id]).mean(axis=1).max() - 0.05
        )
    assert num_within_tolerance >= share * len(result)


def test_best_matching_areas(spark, data_dir):
    areas, products = load_standardized_curves(data_dir)
    assert_good_matches(
        models.approx_best_matching_area(spark, data_dir).collect(),
        products,
        areas,
        share=0.9,
    )


def test_calibrated_probe_count_compares_under_a_third_of_pairs(spark, data_root):
    areas, products = load_standardized_curves(str(data_root / "sf0.1"))
    queries_df = create_unit_curves_df(spark, products)
    candidates_df = create_unit_curves_df(spark, areas)
    index, indexed_df = build_curve_index(candidates_df)
    search_plan_df = index.plan(
        queries_df,
        0.05,
        index.probes_needed(queries_df, indexed_df, 0.05, models.SAMPLE_RECALL),
    )
    assert (
        len(index.pivots) + search_plan_df.selectExpr("avg(pairs)").first()[0]
        < len(areas) / 3
    )
    assert_good_matches(
        find_best_matches(
            queries_df, candidates_df, recall=models.SAMPLE_RECALL
        ).collect(),
        products,
        areas,
        0.9,
    )
    assert_good_matches(
        find_best_matches(queries_df, candidates_df).collect(), products, areas
    )


@pytest.mark.parametrize("smooth", [True, False], ids=["waves", "noise"])
def test_matching_expands_search_to_meet_tolerance(spark, smooth):
    steps = np.random.default_rng(2).normal(size=(2, 1_200, 40))
    points = steps.cumsum(axis=2) if smooth else steps
    points[1, :400] = points[1, 0]
    queries, candidates = (
        standardize_curves(dict(enumerate(subset))) for subset in points
    )
    result_df = find_best_matches(
        create_unit_curves_df(spark, queries),
        create_unit_curves_df(spark, candidates),
        curves_per_block=200,
    )
    assert_good_matches(result_df.collect(), queries, candidates)


def test_query_probes_only_nearby_blocks(spark):
    rng = np.random.default_rng(5)
    points = rng.normal(size=(20, 40))[np.arange(4_200) % 20] + rng.normal(
        scale=0.3, size=(4_200, 40)
    )
    queries_df, candidates_df = (
        create_unit_curves_df(spark, standardize_curves(dict(enumerate(subset))))
        for subset in np.split(points, [200])
    )
    index, _ = build_curve_index(candidates_df, curves_per_block=100)
    assert (
        index.plan(queries_df, 0.05).selectExpr("avg(size(blocks))").first()[0]
        < 0.2 * 40
    )


def test_every_query_is_matched_when_candidates_are_identical(spark):
    queries = standardize_curves(
        dict(enumerate(np.random.default_rng(3).normal(size=(50, 10))))
    )
    candidates = standardize_curves(
        {key: np.arange(10.0) ** 2 * (key + 1) + key for key in range(100)}
    )
    assert_good_matches(
        find_best_matches(
            create_unit_curves_df(spark, queries),
            create_unit_curves_df(spark, candidates),
        ).collect(),
        queries,
        candidates,
    )


def test_splitting_provinces_into_blocks_preserves_pairs_and_groups(spark, data_dir):
    inputs = Inputs(spark, data_dir)
    weekly_df = case_weeks(inputs)
    areas_df = inputs.read("areas")
    assert_matches_sql(
        neighbours.compute_pairwise_correlations(
            weekly_df, areas_df, areas_per_block=2
        ),
        data_dir,
        cases_sql.AREA_PAIR_CORRELATION,
    )
    assert_matches_sql(
        neighbours.find_comovement_groups(weekly_df, areas_df, areas_per_block=2),
        data_dir,
        cases_sql.AREA_COMOVEMENT_GROUPS,
    )


def test_outlier_outside_overlap_does_not_affect_pairwise_correlation(spark):
    series = {
        1: [10**15] + [week % 3 for week in range(30)],
        2: [None] + [week % 3 * 2 for week in range(30)],
    }
    rows = [
        (area, FIRST_WEEK + timedelta(7 * week), value)
        for area in series
        for week, value in enumerate(series[area])
    ]
    weekly_df = create_df(
        spark, "area_id bigint, week date, number_of_cases_weekly bigint", rows
    ).dropna()
    areas_df = create_df(spark, "areas", [(1, None, 7, None), (2, None, 7, None)])
    assert_rows_equal(
        neighbours.compute_pairwise_correlations(weekly_df, areas_df),
        [(1, 2, 7, 30, 1.0)],
    )


def test_connected_components_of_path_and_star_graphs(spark):
    path_nodes = random.Random(4).sample(range(100), 100)
    edges = [(max(pair), min(pair)) for pair in itertools.pairwise(path_nodes)] + [
        (999, leaf) for leaf in range(200, 300)
    ]
    expected = [(node, 0) for node in range(1, 100)] + [
        (node, 200) for node in [*range(201, 300), 999]
    ]
    assert_rows_equal(
        find_connected_components(
            create_df(spark, "node bigint, parent bigint", edges)
        ),
        expected,
    )
