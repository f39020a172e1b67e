import pickle
from dataclasses import replace

import numpy as np
import pytest

from hazecast.models import binning, boosting
from hazecast.models.binning import binned_rows
from hazecast.models.boosting import (
    BoostingSettings,
    fit_boosting,
    split_validation,
    find_early_stopping_round,
)
from hazecast.models.residuals import (
    count_rows,
    hold,
    merge_sparse,
    sum_up,
    sum_up_sparsely,
)
from hazecast.operators.features import training_frame
from hazecast.sources.folder import Folder
from hazecast.sources.inputs import read_table
from hazecast.sources.scratch import IterativeRDD
from tests.compare import to_pandas
from tests.tree_tables import (
    make_noisy_rows,
    iter_candidate_splits,
    score,
    predict_per_tree,
    make_trial,
    walk_nodes,
)


def fitted(spark, rows, trials, settings, partitions=3):
    nodes = (
        fit_boosting(
            spark.createDataFrame(rows).repartition(partitions), trials, settings
        )
        .toArrow()
        .to_pylist()
    )
    return [
        [node | {"trial": None} for node in nodes if node["trial"] == trial_no]
        for trial_no in range(len(trials))
    ]


def reference_tree_predictions(rows, residuals, settings):
    """Return per-row predictions from a reference tree grown best-first with an exhaustive split search."""
    weights, leaves = np.ones(len(rows)), [(np.arange(len(rows)), 0)]

    def split_gain(indices, left):
        return score(residuals, weights, indices[left], indices[~left], l2=1) - score(
            residuals, weights, indices, l2=1
        )

    while len(leaves) < settings.leaves:
        candidates = [
            (split_gain(indices, left), leaf_idx, left)
            for leaf_idx, (indices, depth) in enumerate(leaves)
            for left in iter_candidate_splits(
                rows.iloc[indices], settings.min_leaf_rows
            )
            if depth != settings.depth
        ]
        best_gain, leaf_idx, left = max(
            candidates, key=lambda candidate: candidate[0], default=(0, None, None)
        )
        if best_gain <= 0:
            break
        indices, depth = leaves.pop(leaf_idx)
        leaves += [(indices[left], depth + 1), (indices[~left], depth + 1)]
    predictions = np.zeros(len(rows))
    for indices, _ in leaves:
        predictions[indices] = 0.05 * residuals[indices].sum() / (len(indices) + 1)
    return predictions


@pytest.mark.parametrize(
    "shape", [{"depth": 3}, {"depth": None, "leaves": 9}, {"depth": None, "leaves": 2}]
)
def test_trees_match_reference_implementation(spark, shape):
    rows = make_noisy_rows(600)
    settings = BoostingSettings(rounds=4, held_back_share=0, **shape)
    [nodes] = fitted(spark, rows, [make_trial(600)], settings)
    residuals = rows.target_24.to_numpy() - rows.target_24.mean()
    assert nodes[0]["base_value"] == pytest.approx(rows.target_24.mean())
    assert len(predict_per_tree(nodes, rows)) == 4
    for predictions in predict_per_tree(nodes, rows):
        assert predictions == pytest.approx(
            reference_tree_predictions(rows, residuals, settings), abs=1e-9
        )
        residuals -= predictions


def test_model_depends_only_on_its_training_rows(spark, monkeypatch):
    rows = make_noisy_rows(30_000, levels=1000)
    settings = BoostingSettings(rounds=2, depth=2)
    [standalone] = fitted(spark, rows[:20_000], [make_trial(20_000)], settings)
    monkeypatch.setattr(boosting, "_FAN_IN", 2)
    trials = [make_trial(30_000), make_trial(20_000), make_trial(900, features=("c",))]
    _, batched, single_feature = fitted(
        spark, rows[::-1], trials, settings, partitions=5
    )
    assert batched == standalone
    assert {node["feature"] for node in single_feature} == {"c", None}


def test_early_stopping_truncates_model_at_best_round(spark):
    rows = make_noisy_rows(400)
    settings = BoostingSettings(rounds=25, depth=2, learning_rate=0.5, patience=3)
    [early_stopped] = fitted(spark, rows, [make_trial(400)], settings)
    [full_model] = fitted(
        spark, rows, [make_trial(335)], replace(settings, held_back_share=0)
    )
    validation = rows[359:]
    predictions = full_model[0]["base_value"] + predict_per_tree(
        full_model, validation
    ).cumsum(axis=0)
    best_round = find_early_stopping_round(
        ((predictions - validation.target_24.to_numpy()) ** 2).sum(axis=1), patience=3
    )
    assert 1 < best_round < 22
    assert predict_per_tree(early_stopped, rows) == pytest.approx(
        predict_per_tree(full_model, rows)[:best_round]
    )


@pytest.mark.parametrize(
    ("errors", "kept"),
    [
        ([5], 1),
        ([5, 5, 5], 1),
        ([5, 4, 3], 3),
        ([5, *[6] * 9, 4], 11),
        ([5, *[6] * 10, 4], 1),
        ([5, 6, 4, 7], 3),
    ],
)
def test_early_stopping_triggers_after_ten_rounds_without_improvement(errors, kept):
    assert find_early_stopping_round(errors) == kept


@pytest.mark.parametrize(
    ("hours", "grown_on", "validated_on"),
    [(205, range(160), range(184, 205)), (5, [0], [4]), (1, [0], [0])],
)
def test_validation_split_uses_latest_rows_with_purge_gap(
    spark, hours, grown_on, validated_on
):
    df = spark.range(300).selectExpr("id AS slot", "0D AS target_24")
    [trial] = split_validation(df, [make_trial(hours)], 0.1)
    slots = [
        sorted(row.slot for row in df.where(predicate).collect())
        for predicate in (trial.train, trial.test)
    ]
    assert slots == [list(grown_on), list(validated_on)]


def test_bin_thresholds_follow_quantiles_and_ignore_rounding_error(spark):
    rows = make_noisy_rows(3000).assign(
        a=np.random.default_rng(1).normal(size=3000), b=np.tile([0.1 * 3, 0.3, 7], 1000)
    )
    with binned_rows(spark.createDataFrame(rows), [make_trial(3000)], 20) as (
        _,
        layout,
    ):
        a_edges, b_edges, c_edges = (
            edges[np.isfinite(edges)] for edges in layout.thresholds[0]
        )
    assert np.bincount(a_edges.searchsorted(rows.a)) == pytest.approx(
        np.full(20, 150), abs=8
    )
    assert (list(b_edges), list(c_edges)) == ([3.65], list(np.arange(11) + 0.5))


def test_iterative_rdd_survives_unpersist_and_cleans_up_checkpoint(spark):
    with IterativeRDD(spark, spark.sparkContext.parallelize([0, 100], 2)) as rdd:
        for step in range(13):
            assert rdd.current.collect() == [step, 100 + step]
            if step == 10:
                checkpoint = rdd.current.getCheckpointFile()
            rdd.current.unpersist(blocking=True)
            rdd.update(lambda value: value + 1)
    assert not Folder(spark, checkpoint).exists()


def test_residuals_are_materialized_periodically_without_changing_trees(
    spark, monkeypatch
):
    updates, original_update = [], IterativeRDD.update
    monkeypatch.setattr(
        IterativeRDD,
        "update",
        lambda rdd, func: updates.append(func) or original_update(rdd, func),
    )
    rows = make_noisy_rows(600)
    settings = BoostingSettings(rounds=13, depth=2, held_back_share=0)
    [nodes] = fitted(spark, rows, [make_trial(600)], settings)
    assert 1 <= len(updates) <= 2 and len(predict_per_tree(nodes, rows)) == 13
    residuals = rows.target_24.to_numpy() - rows.target_24.mean()
    for predictions in predict_per_tree(nodes, rows):
        assert predictions == pytest.approx(
            reference_tree_predictions(rows, residuals, settings), abs=1e-9
        )
        residuals -= predictions


def test_task_chunks_rows_and_aggregates_all_chunks():
    rng, n_rows = np.random.default_rng(0), 160_000
    bins = rng.integers(9, size=(2, n_rows), dtype=np.uint8)
    labels = rng.integers(50, size=n_rows).astype(float)
    block = {"trial": 0, "is_test": False, "task": 0, "shard": 0, "n": n_rows}
    chunks = list(hold([block | {"bins": bins.tobytes(), "labels": labels.tobytes()}]))
    assert len(chunks) == 4

    stump = ([(0, 1, 2)], [1.0, 7.0])
    path = ((0, 4, True),)
    [sums] = sum_up({0: ([path], [stump], n_rows, 100.0)}, 9, [*chunks, None])
    left = bins[0] <= 4
    residuals = labels - np.where(bins[1] <= 2, 1, 7)
    for histogram, column in zip(sums[0, False][0], bins[:, left], strict=True):
        assert list(histogram) == list(
            np.bincount(column, None, 9) + 1j * np.bincount(column, residuals[left], 9)
        )


def test_root_row_counts_are_computed_once(spark, monkeypatch):
    root_counts = []
    original_one_pass = boosting._one_pass

    def record_counts(residuals, requests, *args, **kwargs):
        sums = original_one_pass(residuals, requests, *args, **kwargs)
        root_counts.append(sums[0, False].real[0, 0].sum())
        return sums

    monkeypatch.setattr(boosting, "_one_pass", record_counts)
    [nodes] = fitted(
        spark,
        make_noisy_rows(600),
        [make_trial(600)],
        BoostingSettings(rounds=2, depth=1, held_back_share=0),
    )
    assert root_counts == [600, 0, 0, 0]
    assert [node["cover"] for node in nodes if node["node_no"] == 0] == [600, 600]


def test_partitions_rebalance_after_a_trial_finishes_without_changing_model(
    spark, monkeypatch
):
    rows = make_noisy_rows(4000).assign(target_48=7.0)
    settings = BoostingSettings(rounds=7, depth=1, patience=1)
    [standalone] = fitted(spark, rows, [make_trial(4000)], settings)
    partition_sizes = []
    original_grow_trees = boosting._grow_trees

    def iter_small_chunks(blocks):
        for trial, is_test, bins, labels in hold(blocks):
            for start in range(0, len(labels), 20):
                yield trial, is_test, bins[:, start : start + 20], labels[
                    start : start + 20
                ]

    def record_partition_sizes(residuals, *args):
        partition_sizes.append(residuals.mapPartitions(count_rows).collect())
        original_grow_trees(residuals, *args)

    for name, value in {
        "hold": iter_small_chunks,
        "PIECE_ROWS": 20,
        "_grow_trees": record_partition_sizes,
    }.items():
        monkeypatch.setattr(boosting, name, value)
    _, batched = fitted(
        spark, rows, [replace(make_trial(4000), horizon=48), make_trial(4000)], settings
    )
    assert batched == standalone
    assert (
        max(partition_sizes[-1])
        <= sum(partition_sizes[-1]) / spark.sparkContext.defaultParallelism + 20
    )


@pytest.mark.parametrize("shape", [{"depth": 3}, {"depth": None, "leaves": 9}])
def test_speculative_nodes_reduce_passes_without_changing_trees(
    spark, monkeypatch, shape
):
    passes, original_one_pass = [], boosting._one_pass
    monkeypatch.setattr(
        boosting,
        "_one_pass",
        lambda *args, **kwargs: passes.append(1) or original_one_pass(*args, **kwargs),
    )
    rows = make_noisy_rows(600)
    settings = BoostingSettings(rounds=12, held_back_share=0, **shape)
    [nodes] = fitted(spark, rows, [make_trial(600)], settings)
    levels = {
        (node["tree_no"], depth)
        for node, _, depth in walk_nodes(nodes, rows)
        if node["feature"]
    }
    assert len(passes) < 0.8 * len(levels)
    residuals = rows.target_24.to_numpy() - rows.target_24.mean()
    for predictions in predict_per_tree(nodes, rows):
        assert predictions == pytest.approx(
            reference_tree_predictions(rows, residuals, settings), abs=1e-9
        )
        residuals -= predictions


@pytest.mark.parametrize("with_counts", [True, False])
def test_sparse_histograms_are_smaller_and_match_dense(with_counts):
    rng = np.random.default_rng(0)
    bins = rng.integers(9, size=(6, 5000), dtype=np.uint8)
    labels = rng.integers(-3, 4, 5000).astype(float)
    chunks = [(0, False, bins, labels), (0, True, bins, labels)]
    requests = {0: ([(), ((0, 4, True),), ((0, 200, False),)], [], 10_000, 10.0)}
    [dense], [sparse] = (
        aggregate(requests, 255, chunks, with_counts)
        for aggregate in (sum_up, sum_up_sparsely)
    )
    assert len(pickle.dumps(sparse)) < len(pickle.dumps(dense)) / 10
    merged = merge_sparse([sparse, {}, sparse])
    assert merged.keys() == dense.keys() and all(
        np.array_equal(merged[key], 2 * dense[key]) for key in dense
    )


def test_pass_runs_one_task_per_core_regardless_of_file_count(spark, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    settings = BoostingSettings(rounds=1, depth=2, held_back_share=0)
    n_rows = (6 * cores) ** 2
    sizes = []
    original_grow_trees = boosting._grow_trees

    def record_partition_sizes(residuals, *args):
        sizes.append(residuals.mapPartitions(count_rows).collect())
        original_grow_trees(residuals, *args)

    expected = fitted(spark, make_noisy_rows(n_rows), [make_trial(n_rows)], settings)
    monkeypatch.setattr(boosting, "_grow_trees", record_partition_sizes)
    monkeypatch.setattr(binning, "_MIN_BLOCK_ROWS", 1)
    monkeypatch.setattr(binning, "_MAX_TASK_ROWS", 12 * cores)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    try:
        assert (
            fitted(spark, make_noisy_rows(n_rows), [make_trial(n_rows)], settings)
            == expected
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert (len(sizes[0]), sum(sizes[0])) == (cores, n_rows) and max(
        sizes[0]
    ) < 1.3 * n_rows / cores
