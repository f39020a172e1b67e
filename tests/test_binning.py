import re

import numpy as np

from hazecast.models import binning
from tests.test_plans import count_shuffled_rows
from tests.tree_tables import INPUT_FEATURES, make_noisy_rows, make_trial


def test_bins_are_computed_per_trial_without_shuffling_raw_features(spark, monkeypatch):
    plans, original_staged = [], binning.staged

    def staged_spy(rows, purpose):
        plans.append(
            spark._jvm.PythonSQLUtils.explainString(
                rows._jdf.queryExecution(), "formatted"
            )
        )
        return original_staged(rows, purpose)

    monkeypatch.setattr(binning, "staged", staged_spy)
    pdf = make_noisy_rows(3000, levels=500)
    train_sizes = (3000, 700, 40)
    trials = [make_trial(size) for size in train_sizes]
    with binning.binned_rows(spark.createDataFrame(pdf[::-1]), trials, 16) as (
        blocks,
        layout,
    ):
        binned_by_trial = {
            binned.trial: binned for binned in binning.shares(blocks.collect())
        }
    for trial_idx, size in enumerate(train_sizes):
        expected = [
            edges.searchsorted(pdf[name][:size])
            for edges, name in zip(layout.thresholds[trial_idx], INPUT_FEATURES)
        ]
        assert np.array_equal(binned_by_trial[trial_idx].bins, expected)
        assert list(binned_by_trial[trial_idx].labels) == list(pdf.target_24[:size])
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", plans[0])
    assert shuffle_inputs and not re.search(r"\b[abc]#", "".join(shuffle_inputs))


def test_binned_rows_are_shuffled_once_in_batches_and_sorted_within_shards(spark):
    pdf = make_noisy_rows(20_000).assign(target_24=np.arange(20_000.0))
    pdf.loc[10_000:, "city_name"] = "B"
    trials = [make_trial(20_000), make_trial(9000)]
    df = spark.createDataFrame(pdf[::-1]).coalesce(2)
    blocks = binning._build_blocks(
        df, trials, binning._compute_thresholds(df, trials, 16)
    )
    [n_records] = count_shuffled_rows(blocks)
    assert n_records < 50
    shards = [(block.trial, np.frombuffer(block.labels)) for block in blocks.collect()]
    assert len(shards) == 5 and all((np.diff(labels) > 0).all() for _, labels in shards)
    for trial_idx, trial in enumerate(trials):
        assert sorted(
            np.concatenate(
                [labels for shard_trial, labels in shards if shard_trial == trial_idx]
            )
        ) == list(range(trial.n_train))
