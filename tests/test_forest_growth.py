from dataclasses import replace

import numpy as np
import pytest

from hazecast.models import forest, growth
from hazecast.models.binning import TrialPartition
from hazecast.models.forest import ForestSettings, fit_forests
from hazecast.models.histograms import (
    PairedBins,
    quantize_for_exact_sum,
    build_weighted_histograms,
)
from hazecast.operators.features import training_frame
from hazecast.sources.inputs import read_table
from tests.brute_force import split_train_test
from tests.compare import to_pandas
from tests.tree_tables import (
    make_noisy_rows,
    iter_candidate_splits,
    score,
    predict_per_tree,
    make_trial,
    walk_nodes,
)

UNLIMITED_DEPTH_SETTINGS = ForestSettings(trees=3, depth=None)


def grow_forest_nodes(spark, rows, trials, settings, partitions=3):
    nodes = fit_forests(
        spark.createDataFrame(rows).repartition(partitions), trials, settings
    )
    return nodes.where("trial = 0").toArrow().to_pylist()


def bootstrap_weights(shard_sizes, shards, tree_no):
    sample = growth.draw(
        TrialPartition(0, False, shards, None, None),
        np.array(shard_sizes),
        forest.SEED,
        tree_no,
        root=0,
    )
    return np.bincount(
        sample.rows, sample.weights, sum(shard_sizes[shard] for shard in shards)
    )


def test_per_task_samples_combine_into_full_bootstrap_sample():
    for tree_no in range(5):
        weights = np.concatenate(
            [
                bootstrap_weights([900, 0, 100, 3000], shards, tree_no)
                for shards in ([0], [2, 3])
            ]
        )
        assert list(weights) == list(
            bootstrap_weights([900, 0, 100, 3000], [0, 2, 3], tree_no)
        )
        assert (weights.sum(), (weights > 0).mean()) == (
            4000,
            pytest.approx(1 - 1 / np.e, abs=0.02),
        )


def test_splits_are_optimal_and_only_unsplittable_nodes_are_leaves(spark):
    rows = make_noisy_rows(300)
    rows["target_24"] = labels = np.where(rows.a < 5, 70, (rows.target_24 / 20).round())
    nodes = grow_forest_nodes(
        spark,
        rows,
        [make_trial(300)],
        replace(UNLIMITED_DEPTH_SETTINGS, branch_rows=60),
    )
    for node, indices, depth in walk_nodes(nodes, rows):
        weights = bootstrap_weights([300], [0], node["tree_no"])
        in_bag = indices[weights[indices] > 0]
        split_scores = [
            score(labels, weights, in_bag[left], in_bag[~left])
            for left in iter_candidate_splits(rows.iloc[in_bag], 2)
        ]
        assert (node["cover"], node["n_distinct"], node["depth"]) == (
            weights[in_bag].sum(),
            len(in_bag),
            depth,
        )
        assert (node["feature"] is None) == (
            not split_scores or len(set(labels[in_bag])) == 1
        )
        if node["feature"] is None:
            assert node["leaf_value"] == pytest.approx(
                np.average(labels[in_bag], weights=weights[in_bag])
            )
        else:
            left = rows[node["feature"]].to_numpy()[in_bag] <= node["threshold"]
            assert score(labels, weights, in_bag[left], in_bag[~left]) == pytest.approx(
                max(split_scores), rel=1e-12
            )


def test_forest_is_independent_of_partitioning(spark, monkeypatch):
    rows = make_noisy_rows(12_000, levels=1000)
    settings = replace(UNLIMITED_DEPTH_SETTINGS, trees=2)
    single_task = grow_forest_nodes(
        spark, rows[:9000], [make_trial(9000)], replace(settings, branch_rows=9000)
    )
    monkeypatch.setattr(forest, "BROADCAST_NODES", 16)
    trials = [make_trial(9000), make_trial(12_000)]
    distributed = grow_forest_nodes(
        spark, rows[::-1], trials, replace(settings, branch_rows=3500), partitions=5
    )
    assert sum(node["part"] is None for node in distributed) >= 2
    assert len(distributed) == len(single_task)
    assert (
        predict_per_tree(distributed, rows) == predict_per_tree(single_task, rows)
    ).all()


def test_every_tree_has_bootstrap_sample_with_three_rows(spark):
    roots = [
        node
        for node in grow_forest_nodes(
            spark, make_noisy_rows(3), [make_trial(3)], ForestSettings()
        )
        if node["node_no"] == 0
    ]
    assert [root["cover"] for root in roots] == [3] * 200
    assert {root["n_distinct"] for root in roots} == {1, 2, 3}


@pytest.mark.parametrize(("n_features", "n_bins"), [(1, 32), (4, 2), (5, 32), (3, 255)])
def test_paired_bins_produce_one_histogram_per_feature(n_features, n_bins):
    rng = np.random.default_rng(0)
    bins = rng.integers(n_bins, size=(n_features, 30_000), dtype=np.uint8)
    values = rng.integers(9, size=30_000)
    indices = np.flatnonzero(values)
    actual = PairedBins(bins, n_bins).histogram(
        indices, lambda chunk: 1 + 1j * values[chunk]
    )
    assert np.array_equal(
        actual.real, [np.bincount(column[indices], None, n_bins) for column in bins]
    )
    assert np.array_equal(
        actual.imag, [np.bincount(column, values, n_bins) for column in bins]
    )


def test_find_distinct_labels_detects_different_label_in_last_row():
    labels = np.append(np.full(9000, 5.0), 6)
    all_rows_mask = np.ones(9001, bool)
    assert growth.find_distinct_labels(labels, all_rows_mask) == (5, 6)
    assert growth.find_distinct_labels(labels, labels == 5) == (5, 5)


def test_shallow_forest_skips_subtree_shuffle_without_changing_trees(spark):
    rows = make_noisy_rows(9000, levels=1000)
    settings = ForestSettings(trees=3)
    rows.loc[rows.a < 500, "target_24"] = 70.0
    distributed = grow_forest_nodes(spark, rows, [make_trial(9000)], settings)
    single_task = grow_forest_nodes(
        spark, rows, [make_trial(9000)], replace(settings, branch_rows=9000)
    )
    assert all(node["in_crown"] for node in distributed)
    assert len(distributed) == len(single_task) < 3 * 63
    assert (
        predict_per_tree(distributed, rows) == predict_per_tree(single_task, rows)
    ).all()


@pytest.mark.parametrize("min_rows", [1, 2, 5])
def test_small_nodes_skip_histograms_without_changing_splits(min_rows, monkeypatch):
    rng = np.random.default_rng(0)
    sizes = np.tile(np.arange(1, 41), 30)
    nodes = rng.permutation(np.repeat(np.arange(len(sizes)), sizes))
    bins = rng.integers(1 + nodes % 7, size=(4, len(nodes))).astype(np.uint8)
    labels = rng.integers(1 + nodes % 3) / 4
    sample = growth.Draws(np.arange(len(nodes)), rng.integers(1, 4, len(nodes)), nodes)
    summarized_nodes = []
    original_summaries = growth.summaries
    expected = [
        growth.find_summary_splits(summary, min_rows)
        for summary in original_summaries(bins, labels, sample, range(len(sizes)), 8)
    ]
    monkeypatch.setattr(
        growth,
        "summaries",
        lambda *args: summarized_nodes.extend(args[3]) or original_summaries(*args),
    )
    actual = growth.find_local_splits(bins, labels, sample, 8, min_rows)
    expected = np.concatenate(expected)
    is_split = expected["score"] > -np.inf
    assert 0 < is_split.sum() < len(sizes) and np.array_equal(
        actual[is_split], expected[is_split]
    )
    assert np.array_equal(actual["score"], expected["score"])
    assert np.array_equal(actual["sides"].sum(axis=1), expected["sides"].sum(axis=1))
    assert len(summarized_nodes) == ((sizes < 2 * min_rows) | (sizes > 32)).sum()


@pytest.mark.parametrize("scale", [0, 1e-30, 1, 1e30])
def test_batched_weighted_histograms_are_exact(scale):
    rng, n_rows = np.random.default_rng(0), 50_000
    bins = rng.integers([[0], [3], [5]], [[8], [4], [7]], size=(3, n_rows)).astype(
        np.uint8
    )
    tree_weights = rng.poisson(size=(27, n_rows)).astype(np.uint8)
    labels = quantize_for_exact_sum(
        scale * rng.uniform(-100, 500, n_rows), 1000 * n_rows * scale
    )
    for actual, weights in zip(
        build_weighted_histograms(bins, labels, tree_weights, 8),
        tree_weights,
        strict=True,
    ):
        expected = [
            [np.bincount(column, values, 8) for column in bins]
            for values in (weights > 0, weights, weights * labels)
        ]
        assert np.array_equal(actual, expected)


def test_trees_with_shared_splits_are_batched_without_changing_forest(
    spark, monkeypatch
):
    rows = make_noisy_rows(20_000)
    settings = ForestSettings(trees=60, depth=3)
    node_sums_calls = spark.sparkContext.accumulator(0)
    original_node_sums = growth.node_sums
    monkeypatch.setattr(
        growth,
        "node_sums",
        lambda *args: node_sums_calls.add(1) or original_node_sums(*args),
    )
    batched = grow_forest_nodes(spark, rows, [make_trial(20_000)], settings)
    calls_with_batching = node_sums_calls.value
    monkeypatch.setattr(forest, "_WEIGHTS_HELD", 1)
    assert grow_forest_nodes(spark, rows, [make_trial(20_000)], settings) == batched
    assert calls_with_batching <= 0.75 * (node_sums_calls.value - calls_with_batching)
