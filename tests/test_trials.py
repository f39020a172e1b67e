import threading

from hazecast.models.trials import run_models
from tests.tree_tables import make_trial


def test_fits_models_concurrently_on_small_training_sets(spark):
    barrier = threading.Barrier(2, timeout=60)
    models = dict.fromkeys("ab", lambda *_: barrier.wait())
    assert sorted(run_models(spark.range(1), [make_trial(1000)], models).values()) == [
        0,
        1,
    ]


def test_fits_models_sequentially_on_large_training_sets(spark):
    models = dict.fromkeys("ab", lambda *_: threading.get_ident())
    assert run_models(spark.range(1), [make_trial(10**9)], models) == dict.fromkeys(
        "ab", threading.get_ident()
    )
