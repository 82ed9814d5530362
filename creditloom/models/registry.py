"""The model registry: versioned releases, evaluation history and the champion model.

``releases``  the releases published by training, one version each
``runs``      the append-only run ledger, with one record per model and evaluation
``champion``  the release and name of the model that scoring jobs load
"""

import json
import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from creditloom.frames import create_local_df
from creditloom.models.base import predict_all
from creditloom.models.release import Release, Scorer
from creditloom.operators.metrics import CONFUSION_COUNTS, METRICS, evaluate
from creditloom.schema import LABEL
from creditloom.sources.locations import join_path, exists
from creditloom.sources.tables import publish_table, read_table

# Alias for the production model when it is compared with new candidates.
CURRENT = "current"

_RECORD_SCHEMA = ", ".join(
    [
        "evaluation_id string, release string, model_name string, run_order int",
        "parameters map<string, string>",
        *(f"{name} bigint" for name in CONFUSION_COUNTS),
        *(f"{name} double" for name in METRICS),
        "is_best boolean",
    ]
)

# Default metrics for a model with no predictions.
_EMPTY_METRICS = Row(
    **dict.fromkeys(CONFUSION_COUNTS, 0),
    **dict.fromkeys(METRICS[:-1], 0.0),
    roc_auc=None,
)


def judge_release(release: Release, examples: DataFrame) -> dict[str, Row]:
    """Return each saved model's confusion counts and metrics on ``inputs`` and ``label``."""
    return evaluate_by_model(
        predict_all(release.models(), examples, LABEL), release.catalogue
    )


def evaluate_by_model(
    predictions: DataFrame, model_names: Iterable[str]
) -> dict[str, Row]:
    """Return confusion counts and metrics per named model, or defaults if it has no predictions."""
    metrics_by_model = {row.model_name: row for row in evaluate(predictions).collect()}
    return {name: metrics_by_model.get(name, _EMPTY_METRICS) for name in model_names}


def select_best_model(results: Mapping[str, Row]) -> str | None:
    """Return the model name with the highest positive ROC AUC (first on ties), or ``None``."""
    candidates = (name for name, result in results.items() if result.roc_auc)
    return max(candidates, key=lambda name: results[name].roc_auc, default=None)


def format_settings(settings: Column) -> Column:
    """Format a settings map as comma-separated ``name=value`` pairs, sorted by name."""
    entries = F.sort_array(F.map_entries(settings))
    return F.concat_ws(
        ",", F.transform(entries, lambda e: F.concat_ws("=", e["key"], e["value"]))
    )


class Registry:
    """A model registry at ``location``, which does not have to exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self.releases = join_path(location, "releases")
        self._runs = join_path(location, "runs")
        self._champion = join_path(location, "champion")

    def record(
        self,
        release: Release,
        results: Mapping[str, Row],
        best_name: str | None,
        incumbent: tuple[Release, str] | None = None,
    ) -> DataFrame:
        """Append one record per model, promote ``best_name``, and return the persisted records.

        ``incumbent`` is a baseline model from another release and is recorded as ``CURRENT``.
        """
        evaluation_id = uuid.uuid4().hex
        runs = {CURRENT: incumbent} if incumbent else {}
        runs |= {name: (release, name) for name in release.catalogue}
        records = []
        for name, (source, saved_name) in runs.items():
            entry = source.catalogue[saved_name]
            run = (
                evaluation_id,
                source.folder,
                name,
                entry.run_order,
                json.loads(entry.settings),
            )
            metric_values = (
                results[name][metric] for metric in CONFUSION_COUNTS + METRICS
            )
            records.append((*run, *metric_values, name == best_name))
        records_df = create_local_df(self._spark, records, _RECORD_SCHEMA)
        timestamped_df = records_df.withColumn("recorded_at", F.current_timestamp())
        # Write a single file so the evaluation is appended atomically.
        timestamped_df.coalesce(1).write.mode("append").parquet(self._runs)
        if best_name is not None:
            self.promote(*runs[best_name])
        return self.runs().filter(F.col("evaluation_id") == evaluation_id)

    def runs(self) -> DataFrame:
        """Read the full run ledger."""
        return read_table(self._spark, self._runs, "run ledger")

    def promote(self, release: Release, name: str) -> None:
        """Set model ``name`` in ``release`` as the champion that scoring jobs load."""
        schema = "release string, model_name string"
        publish_table(
            create_local_df(self._spark, [(release.folder, name)], schema),
            self._champion,
        )

    def has_champion(self) -> bool:
        """Return whether any model has been promoted in this registry."""
        return exists(self._spark, self._champion)

    def champion(self) -> tuple[Release, str]:
        """Return the release and name of the most recently promoted model."""
        release_path, name = read_table(
            self._spark, self._champion, "promoted model"
        ).first()
        return Release(self._spark, release_path), name


def find_model(
    spark: SparkSession, location: str, model_name: str | None = None
) -> tuple[Release, str]:
    """Resolve a model's release and name from a registry or release location.

    ``model_name`` defaults to the registry's champion or the release's only model.
    """
    registry = Registry(spark, location)
    if registry.has_champion():
        release, champion_name = registry.champion()
        return release, model_name or champion_name
    release = Release(spark, location)
    if model_name is None and len(release.catalogue) != 1:
        raise ValueError(
            f"Name one of the models at {location}: {', '.join(release.catalogue)}"
        )
    return release, model_name or next(iter(release.catalogue))


def load_scorer(
    spark: SparkSession, location: str, model_name: str | None = None
) -> Scorer:
    """Load the model resolved by ``find_model``, along with its preprocessor."""
    release, name = find_model(spark, location, model_name)
    return release.scorer(name)
