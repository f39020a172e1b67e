"""Jobs that export the served forests as self-contained pipeline models and batch score every stored hour."""

from collections import defaultdict
from collections.abc import Sequence
from contextlib import ExitStack
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.models.stages import get_feature_signature, build_forecaster
from hazecast.parallel import parallel_map
from hazecast.schema import HORIZONS
from hazecast.sources.folder import Folder
from hazecast.sources.registry import get_served_forests
from hazecast.sources.scratch import staged
from hazecast.sources.tables import RevisionSnapshot, OverwriteTable

_FORECASTER_DIR_PREFIX = "horizon="


def save_forecasters(
    registry_entries: DataFrame, folder: Folder, horizons: Sequence[int] = HORIZONS
) -> None:
    """Save each horizon's latest forest with its feature stages as a new revision of ``folder``."""
    versions, nodes = get_served_forests(registry_entries, horizons)
    with RevisionSnapshot(folder).add() as revision:

        def save_forecaster(horizon: int) -> None:
            model = build_forecaster(
                nodes.filter(F.col("horizon_hours") == horizon),
                horizon,
                versions.get(horizon),
            )
            model.write().session(folder.spark).save(
                (revision / f"{_FORECASTER_DIR_PREFIX}{horizon}").path
            )

        parallel_map(folder.spark, save_forecaster, horizons)


def load_forecasters(folder: Folder) -> list[PipelineModel]:
    """Load the forecasters from the latest revision of ``folder``."""
    revisions = RevisionSnapshot(folder)
    latest_revision = revisions[revisions.newest]
    paths = [
        (latest_revision / name).path
        for name in sorted(latest_revision.names())
        if name.startswith(_FORECASTER_DIR_PREFIX)
    ]
    return parallel_map(folder.spark, PipelineModel.load, paths)


def run_bulk_scoring(
    features: DataFrame, model_folder: Folder, output: OverwriteTable
) -> DataFrame:
    """Overwrite ``output`` with forecasts from every stored hour, without refitting, and return the stored rows.

    Features are computed once for each group of forecasters with identical feature stages.
    """
    models_by_signature = defaultdict(list)
    for model in load_forecasters(model_folder):
        models_by_signature[get_feature_signature(model)].append(model)
    with ExitStack() as stack:
        forecasts = []
        for models in models_by_signature.values():
            transformed_df = stack.enter_context(
                staged(
                    PipelineModel(models[0].stages[:-1]).transform(features), "features"
                )
            )
            forecasts += [
                model.stages[-1].transform(transformed_df) for model in models
            ]
        return output.write(reduce(lambda left, right: left.union(right), forecasts))
