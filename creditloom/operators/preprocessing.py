"""Feature preprocessing: imputation, standardisation and one-hot encoding."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.frames import (
    collect_bounded,
    materialise,
    create_local_df,
    run_concurrently,
)
from creditloom.functions import sql_text
from creditloom.functions.inputs import build_sparse_inputs
from creditloom.functions.numbers import known
from creditloom.operators.joins import Lookup
from creditloom.operators.moments import Moments, column_moments
from creditloom.operators.ordering import with_rank_in_class
from creditloom.operators.quantiles import exact_medians
from creditloom.schema import (
    CATEGORICAL_FEATURES,
    FEATURE_TYPES,
    INPUTS,
    MISSING,
    NUMERIC_FEATURES,
)
from creditloom.sources.tables import read_table

log = logging.getLogger(__name__)

# Up to this many one-hot indicators are encoded densely. Beyond that, they are kept in a lookup
# table and rows use a sparse encoding.
MAX_DENSE_INDICATORS = 256
_INPUTS_PER_METHOD = 32

# Fitting and applying a preprocessor has no width limit, but a model must fit in memory.
MAX_MODEL_WIDTH = 5_000_000

INPUT_SCHEMA = (
    "input_name string, input_no int, fill_value double, center double, scale double"
)

# A standard deviation this small relative to the mean is rounding error in a constant column.
_CONSTANT_TOLERANCE = 1e-14


@dataclass(frozen=True)
class ModelInput:
    """A numeric feature, or the one-hot indicator ``feature=VALUE`` of a categorical feature."""

    name: str
    fill_value: float
    center: float = 0.0
    scale: float = 1.0

    @classmethod
    def standardising(
        cls, name: str, moments: Moments, fill_value: float = 0.0
    ) -> "ModelInput":
        """Create an input that scales the imputed column to zero mean and unit variance.

        A constant column gets scale 1, so all its values become 0.
        """
        imputed = moments.filled(fill_value)
        if not imputed.values:
            return cls(name, fill_value)
        if imputed.deviation <= _CONSTANT_TOLERANCE * abs(imputed.mean):
            return cls(name, fill_value, imputed.low)
        return cls(name, fill_value, imputed.mean, imputed.deviation)

    def sql(self) -> str:
        """Return SQL for ``(feature - center) / scale``, imputing nulls with ``fill_value``."""
        feature, is_indicator, category = self.name.partition("=")
        if is_indicator:
            raw = f"double({sql_text.name(feature)} = {sql_text.text(category)})"
        else:
            raw = sql_text.known(feature)
        fill, center, scale = map(
            sql_text.number, (self.fill_value, self.center, self.scale)
        )
        return f"((coalesce({raw}, {fill}) - {center}) / {scale})"


class Vocabulary:
    """A lookup ``table`` with ``INPUT_SCHEMA`` for one-hot encoding any number of categories."""

    def __init__(
        self, indicators: DataFrame, start_index: int, *order_by: Column | str
    ):
        """Index ``indicators`` (``input_name``, ``fill_value``), sorted by ``order_by``."""
        ranked = with_rank_in_class(
            indicators.withColumn("all", F.lit(0)), "all", *order_by
        )
        index_sql = f"int(rank + {start_index}) AS input_no"
        self.table = materialise(
            ranked.selectExpr(
                "input_name", index_sql, "fill_value", "0D AS center", "1D AS scale"
            )
        )
        feature_stats = self.table.groupBy(F.substring_index("input_name", "=", 1)).agg(
            F.count("*"), F.expr("min(input_no) FILTER (WHERE fill_value = 1)")
        )
        rows = collect_bounded(feature_stats, MAX_DENSE_INDICATORS, "text features")
        self.size = sum(count for _, count, _ in rows)
        self.set_by_null = {feature: index for feature, _, index in rows}

    def with_numbers(self, features: DataFrame, name: str) -> DataFrame:
        """Add column ``name``, a sorted array of each row's active indicator indices."""
        indices = {}
        for feature, default in self.set_by_null.items():
            category = F.substr("input_name", F.lit(len(feature) + 2)).alias(feature)
            lookup_df = self.table.filter(F.col("input_name").startswith(f"{feature}="))
            lookup_df = lookup_df.select(
                category, F.col("input_no").alias(f"{feature}_no")
            )
            joined = Lookup(lookup_df, feature).join(features)
            features = joined.select(*features.columns, f"{feature}_no")
            indices[f"{feature}_no"] = F.nvl2(feature, f"{feature}_no", F.lit(default))
        active_indices = F.sort_array(F.array_compact(F.array(*indices.values())))
        return features.withColumn(name, active_indices).drop(*indices)


@dataclass(frozen=True)
class Preprocessor:
    """The fitted model inputs in order. Unseen categories are encoded as all zeros.

    With a ``vocabulary``, its indicators follow the ``inputs`` and the output is sparse.
    """

    inputs: tuple[ModelInput, ...]
    vocabulary: Vocabulary | None = None

    @classmethod
    def fit(
        cls,
        features: DataFrame,
        numeric: Sequence[str] = NUMERIC_FEATURES,
        categorical: Sequence[str] = CATEGORICAL_FEATURES,
    ) -> "Preprocessor":
        """Learn medians, means, standard deviations and categories.

        This takes several passes, so ``features`` should be stored or materialised.
        """
        medians, moments, indicators = run_concurrently(
            features.sparkSession,
            lambda: exact_medians(features, numeric) if numeric else {},
            lambda: column_moments(features, numeric) if numeric else {},
            lambda: (
                _one_hot_inputs(features, categorical, len(numeric) + 1)
                if categorical
                else []
            ),
        )
        numeric_inputs = (
            ModelInput.standardising(name, moments[name], medians[name])
            for name in numeric
        )
        if isinstance(indicators, Vocabulary):
            return cls(tuple(numeric_inputs), indicators)
        return cls((*numeric_inputs, *indicators))

    @classmethod
    def from_table(cls, df: DataFrame) -> "Preprocessor":
        """Rebuild from ``to_frame`` output. Inputs without an ``input_no`` are ordered by name."""
        is_unscaled_indicator = F.expr(
            "contains(input_name, '=') AND fill_value IN (0, 1) AND center = 0 AND scale = 1"
        )
        rows, vocabulary = df.take(MAX_DENSE_INDICATORS + 1), None
        if len(rows) > MAX_DENSE_INDICATORS:
            # The other inputs each need their own expression, so they are few enough to collect.
            rows = df.filter(~is_unscaled_indicator).collect()
            vocabulary = Vocabulary(
                df.filter(is_unscaled_indicator),
                len(rows) + 1,
                "input_no",
                "input_name",
            )
        rows.sort(key=lambda row: (row.input_no or 0, row.input_name))
        inputs = (
            ModelInput(r.input_name, r.fill_value, r.center, r.scale) for r in rows
        )
        return cls(tuple(inputs), vocabulary)

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "Preprocessor":
        """Load a preprocessor written by ``save``."""
        return cls.from_table(read_table(spark, location, "saved preprocessor"))

    @property
    def width(self) -> int:
        """The number of inputs."""
        return len(self.inputs) + (self.vocabulary.size if self.vocabulary else 0)

    @cached_property
    def names(self) -> list[str]:
        """The input names in order, for models that already hold per-input state in memory."""
        names = [item.name for item in self.inputs]
        if self.vocabulary:
            df = self.vocabulary.table.select("input_no", "input_name")
            names += [
                name
                for _, name in sorted(collect_bounded(df, MAX_MODEL_WIDTH, "inputs"))
            ]
        return names

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the fitted state as a DataFrame with one row per input."""
        indexed = enumerate(self.inputs, 1)
        rows = [
            (item.name, i, item.fill_value, item.center, item.scale)
            for i, item in indexed
        ]
        df = create_local_df(spark, rows, INPUT_SCHEMA).coalesce(1)
        return df.union(self.vocabulary.table) if self.vocabulary else df

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the fitted state to a new folder as a Parquet table."""
        self.to_frame(spark).write.parquet(folder)

    def transform(self, features: DataFrame) -> DataFrame:
        """Add the ``inputs`` column, first adding defaults for any missing feature columns."""
        values_sql = sql_text.array(item.sql() for item in self.inputs)
        if len(self.inputs) > _INPUTS_PER_METHOD:
            values_sql = sql_text.isolate_codegen(values_sql)
        required = {item.name.partition("=")[0] for item in self.inputs}
        if not self.vocabulary:
            return add_missing_features(features, required).withColumn(
                INPUTS, F.expr(values_sql)
            )
        features = add_missing_features(
            features, required | set(self.vocabulary.set_by_null)
        )
        active_indices = F.transform("_set", lambda index: index - 1)
        inputs = build_sparse_inputs(self.width, F.expr(values_sql), active_indices)
        indexed = self.vocabulary.with_numbers(features, "_set")
        return indexed.withColumn(INPUTS, inputs).drop("_set")


def explode_inputs(names: Sequence[str], **arrays: Column | str) -> Column:
    """Explode ``arrays`` into one row per input, with ``input_name`` and each array's element."""
    columns = {
        "input_name": F.expr(sql_text.array(map(sql_text.text, names))),
        **arrays,
    }
    aliased = (
        (F.col(c) if isinstance(c, str) else c).alias(name)
        for name, c in columns.items()
    )
    return F.inline(F.arrays_zip(*aliased))


def category_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``(column_name, item, count)`` for each non-null category in ``columns``."""
    unpivoted = df.unpivot([], list(columns), "column_name", "item")
    return (
        unpivoted.filter(F.col("item").isNotNull())
        .groupBy("column_name", "item")
        .count()
    )


def column_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Return each column's mode (the smallest on a tie), or 'missing' if it has no values."""
    mode = F.min(F.struct(-F.col("count"), "item"))["item"]
    modes = dict(
        category_counts(df, columns).groupBy("column_name").agg(mode).collect()
    )
    return {column: modes.get(column, MISSING) for column in columns}


def _one_hot_inputs(
    features: DataFrame, columns: Sequence[str], start_index: int
) -> list[ModelInput] | Vocabulary:
    counts_df = category_counts(features, columns)
    rows = counts_df.take(MAX_DENSE_INDICATORS + 1)
    if len(rows) > MAX_DENSE_INDICATORS:
        name = F.concat_ws("=", "column_name", "item")
        mode = map("=".join, column_modes(features, columns).items())
        fill_value = name.isin(*mode).cast("double")
        indicators = counts_df.withColumns(
            {"input_name": name, "fill_value": fill_value}
        )
        column_position = F.array_position(F.lit(list(columns)), F.col("column_name"))
        return Vocabulary(indicators, start_index, column_position, "item")
    inputs = []
    for column in columns:
        counts = dict(
            sorted((item, count) for name, item, count in rows if name == column)
        )
        # These fill values encode a null as the most frequent category.
        mode = max(counts, key=counts.get, default=None)
        inputs += [
            ModelInput(f"{column}={value}", float(value == mode)) for value in counts
        ]
    return inputs


def find_missing_features(features: DataFrame) -> list[str]:
    """Return the model feature columns that are missing from ``features``."""
    present = set(features.columns)
    return [
        name for name in NUMERIC_FEATURES + CATEGORICAL_FEATURES if name not in present
    ]


def add_missing_features(
    features: DataFrame, required: set[str] | None = None
) -> DataFrame:
    """Add missing feature columns (0 if numeric, 'missing' if categorical) and log a warning."""
    missing = [
        name
        for name in find_missing_features(features)
        if required is None or name in required
    ]
    if not missing:
        return features
    log.warning("Absent feature columns take their defaults: %s", ", ".join(missing))
    return features.withColumns(
        {
            name: F.lit(MISSING if name in CATEGORICAL_FEATURES else 0).cast(
                FEATURE_TYPES[name]
            )
            for name in missing
        }
    )


def conform_columns(features: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select exactly ``keys`` and the sixteen model features, preserving existing nulls."""
    return add_missing_features(features).select(
        *keys, *NUMERIC_FEATURES, *CATEGORICAL_FEATURES
    )


def fit_fill_values(
    df: DataFrame, numeric: Sequence[str], categorical: Sequence[str]
) -> dict[str, float | str]:
    """Compute the exact median of each numeric column and the mode of each categorical column."""
    medians, modes = run_concurrently(
        df.sparkSession,
        lambda: exact_medians(df, numeric),
        lambda: column_modes(df, categorical),
    )
    return medians | modes


def impute_missing(df: DataFrame, fill_values: dict[str, float | str]) -> DataFrame:
    """Replace null and NaN with ``fill_values``, and count the replacements in ``filled_count``."""
    original = {
        name: F.col(name) if isinstance(fill, str) else known(name)
        for name, fill in fill_values.items()
    }
    imputed = {
        name: F.coalesce(col, F.lit(fill_values[name]))
        for name, col in original.items()
    }
    null_count = sum(col.isNull().cast("int") for col in original.values())
    return df.withColumn("filled_count", null_count).withColumns(imputed)
