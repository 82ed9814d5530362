"""Model releases: a preprocessor and its fitted models, saved together in one directory.

``saved_inputs``  one row per input: preprocessing parameters and linear model ``weight``
``saved_models``  one row per model: name, training order, kind, intercept and settings
``saved_leaves``  one row per leaf, for tree models stored as a table
``mllib/NAME``    tree models stored in MLlib's native format
``forests/NAME``  forests stored as a table of complete trees
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from creditloom.frames import collect_bounded, create_local_df, run_concurrently
from creditloom.functions.numbers import double_array
from creditloom.models.base import RiskModel
from creditloom.models.linear import LinearModel
from creditloom.models.stored_forest import StoredForest
from creditloom.models.trees import FittedEnsemble, TreeEnsemble
from creditloom.operators.preprocessing import (
    INPUT_SCHEMA,
    MAX_MODEL_WIDTH,
    Preprocessor,
)
from creditloom.sources.locations import (
    qualify_path,
    join_path,
    current,
    exists,
    publishing,
)
from creditloom.sources.tables import table_location, write_table

# Models are held in memory and sent to every task, so size limits are enforced on load.
MAX_MODELS = 1000
MAX_TABLE_LEAVES = 100_000

_SCHEMAS = {
    "saved_inputs": f"{INPUT_SCHEMA}, weight double",
    "saved_models": (
        "model_name string, run_order int, kind string, intercept double, settings string"
    ),
    "saved_leaves": (
        "model_name string, tree_no int, leaf_value double, "
        "path array<struct<input_name: string, threshold: double, is_left: boolean, share: double>>"
    ),
}


@dataclass(frozen=True)
class Scorer:
    """A model bundled with its preprocessor for use in scoring jobs."""

    name: str
    preprocessor: Preprocessor
    model: RiskModel

    def score(self, features: DataFrame) -> DataFrame:
        """Add ``inputs`` and ``risk_probability`` to a feature table."""
        return self.model.predict(self.preprocessor.transform(features))


class Release:
    """A saved release whose tables are loaded lazily."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self.folder = qualify_path(spark, current(spark, location, "saved release"))

    def _table(self, name: str) -> DataFrame:
        location = current(
            self._spark, table_location(self.folder, name), f"table {name}"
        )
        return self._spark.read.schema(_SCHEMAS[name]).parquet(location)

    @cached_property
    def preprocessor(self) -> Preprocessor:
        """The preprocessor shared by all models in this release."""
        return Preprocessor.from_table(self._table("saved_inputs"))

    @cached_property
    def weights(self) -> tuple[float, ...]:
        """The linear model's weights, in input order."""
        weights_df = self._table("saved_inputs").select("input_name", "weight")
        weights = dict(collect_bounded(weights_df, MAX_MODEL_WIDTH, "inputs"))
        return tuple(weights[name] for name in self.preprocessor.names)

    @cached_property
    def catalogue(self) -> dict[str, Row]:
        """The rows of ``saved_models`` keyed by model name, in training order."""
        rows = collect_bounded(self._table("saved_models"), MAX_MODELS, "models")
        return {
            row.model_name: row for row in sorted(rows, key=lambda row: row.run_order)
        }

    def model(self, name: str) -> RiskModel:
        """Load model ``name``, raising ``FileNotFoundError`` if it is not in the release."""
        if name not in self.catalogue:
            available = ", ".join(self.catalogue)
            raise FileNotFoundError(
                f"No model {name!r} found at {self.folder}, only {available}"
            )
        entry = self.catalogue[name]
        mllib_path = join_path(self.folder, "mllib", name)
        if entry.kind == "linear":
            return LinearModel(entry.intercept, self.weights)
        if exists(self._spark, mllib_path):
            return FittedEnsemble.load(self._spark, entry.kind, mllib_path)
        if exists(self._spark, forest_path := join_path(self.folder, "forests", name)):
            return StoredForest.load(self._spark, forest_path)
        leaves_df = self._table("saved_leaves").filter(F.col("model_name") == name)
        leaves = collect_bounded(leaves_df, MAX_TABLE_LEAVES, "saved leaves")
        if not leaves:
            raise FileNotFoundError(
                f"No trees of model {name!r} found at {self.folder}"
            )
        input_names = self.preprocessor.names
        return TreeEnsemble.from_leaves(
            entry.kind, entry.intercept, leaves, input_names
        )

    def models(self) -> dict[str, RiskModel]:
        """Load all models, keyed by name and in training order."""
        return {name: self.model(name) for name in self.catalogue}

    def scorer(self, name: str) -> Scorer:
        """Load model ``name`` along with its preprocessor."""
        return Scorer(name, self.preprocessor, self.model(name))


def publish_release(
    spark: SparkSession,
    location: str,
    preprocessor: Preprocessor,
    models: Mapping[str, LinearModel | FittedEnsemble | StoredForest],
    settings: Mapping[str, Mapping[str, str]],
) -> Release:
    """Publish fitted ``models`` as the current release at ``location``, preserving their order."""
    linear_models = [model for model in models.values() if model.kind == "linear"]
    if len(linear_models) > 1:
        raise ValueError("A release holds at most one linear model")
    weights = linear_models[0].weights if linear_models else [0.0] * preprocessor.width
    weight_col = F.element_at(double_array(weights), F.col("input_no"))
    model_rows = [
        (
            name,
            order,
            model.kind,
            model.intercept,
            json.dumps(settings[name], sort_keys=True),
        )
        for order, (name, model) in enumerate(models.items(), 1)
    ]
    tables = [
        ("saved_inputs", preprocessor.to_frame(spark).withColumn("weight", weight_col)),
        ("saved_models", create_local_df(spark, model_rows, _SCHEMAS["saved_models"])),
    ]
    ensembles = [
        (
            model,
            join_path("forests" if isinstance(model, StoredForest) else "mllib", name),
        )
        for name, model in models.items()
        if model.kind != "linear"
    ]

    with publishing(spark, location) as path:
        run_concurrently(
            spark,
            *(
                partial(write_table, df.coalesce(1), table_location(path, name))
                for name, df in tables
            ),
            *(
                partial(model.save, join_path(path, subpath))
                for model, subpath in ensembles
            ),
        )
    return Release(spark, path)
