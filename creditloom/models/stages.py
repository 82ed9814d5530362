"""``pyspark.ml.Pipeline`` stages for feature engineering, proxy labelling and preprocessing.

These stages let any MLlib classifier be fitted directly from transactions, with the full pipeline
saved and loaded as one ``PipelineModel``. Fitted state is small and is stored in ML params.
"""

from dataclasses import astuple

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from creditloom.frames import collect_bounded, materialise, create_local_df
from creditloom.functions.inputs import InputExpressions
from creditloom.operators import features
from creditloom.operators.preprocessing import (
    INPUT_SCHEMA,
    MAX_MODEL_WIDTH,
    ModelInput,
    Preprocessor,
)
from creditloom.operators.segmentation import Segment, Segmentation, segment_customers
from creditloom.schema import CATEGORICAL_FEATURES, INPUTS, NUMERIC_FEATURES, SEED


def _param(name: str, doc: str) -> Param:
    return Param(Params._dummy(), name, doc)


class _Stage(Params, DefaultParamsReadable, DefaultParamsWritable):
    """Base class for stages that store all their state in ML params."""

    def __init__(self, **values):
        super().__init__()
        self._set(**values)


class RfmTransformer(_Stage, Transformer):
    """Aggregates transactions into recency, frequency and monetary value (RFM) per customer."""

    as_of = _param(
        "as_of", "the ISO time that recency runs to, or None for the latest transaction"
    )
    day_count = _param(
        "day_count", "'elapsed' for 24-hour days or 'calendar' for UTC dates"
    )

    def __init__(self, as_of: str | None = None, day_count: str = "elapsed"):
        super().__init__(as_of=as_of, day_count=day_count)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return features.rfm(
            dataset, self.getOrDefault("as_of"), self.getOrDefault("day_count")
        )


class ProfileTransformer(_Stage, Transformer):
    """Aggregates transactions into sixteen statistics per customer."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return features.customer_profile(dataset)


class FeatureTransformer(_Stage, Transformer):
    """Builds the full feature table from transactions and materialises it for downstream stages."""

    as_of = _param(
        "as_of", "the ISO time that recency runs to, or None for the latest transaction"
    )

    def __init__(self, as_of: str | None = None):
        super().__init__(as_of=as_of)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return materialise(
            features.customer_features(dataset, self.getOrDefault("as_of"))
        )


class RiskLabeller(_Stage, Estimator):
    """Fits k-means segments on a feature table to derive the proxy label."""

    k = _param("k", "the number of segments")
    seed = _param("seed", "for the starting centres")

    def __init__(self, k: int = 3, seed: int = SEED):
        super().__init__(k=k, seed=seed)

    def _fit(self, dataset: DataFrame) -> "RiskLabellerModel":
        fitted = segment_customers(
            dataset, self.getOrDefault("k"), self.getOrDefault("seed")
        )
        return RiskLabellerModel(
            _as_lists(fitted.scaler.inputs), _as_lists(fitted.segments)
        )


class RiskLabellerModel(_Stage, Model):
    """Adds the ``segment``, ``risk_score`` and ``is_high_risk`` columns."""

    scaler = _param("scaler", "the scaling of recency, frequency and monetary value")
    segments = _param("segments", "the fitted segments")

    def __init__(self, scaler: list | None = None, segments: list | None = None):
        super().__init__(scaler=scaler, segments=segments)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        segments = tuple(Segment(*values) for values in self.getOrDefault("segments"))
        return Segmentation(
            _build_preprocessor(self.getOrDefault("scaler")), segments
        ).label(dataset)


class InputEncoder(_Stage, Estimator):
    """Fits imputation, standardisation and one-hot encoding for the model features."""

    numeric = _param("numeric", "the features to fill and standardise")
    categorical = _param("categorical", "the features to turn into indicators")

    def __init__(self, numeric=NUMERIC_FEATURES, categorical=CATEGORICAL_FEATURES):
        super().__init__(numeric=list(numeric), categorical=list(categorical))

    def _fit(self, dataset: DataFrame) -> "InputEncoderModel":
        columns = self.getOrDefault("numeric"), self.getOrDefault("categorical")
        inputs_df = Preprocessor.fit(dataset, *columns).to_frame(dataset.sparkSession)
        return InputEncoderModel(
            list(map(list, collect_bounded(inputs_df, MAX_MODEL_WIDTH, "inputs")))
        )


class InputEncoderModel(_Stage, Model):
    """Adds the ``features`` vector column, which MLlib classifiers read by default."""

    inputs = _param("inputs", "the fitted model inputs in order")

    def __init__(self, inputs: list | None = None):
        super().__init__(inputs=inputs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        inputs_df = create_local_df(
            dataset.sparkSession, self.getOrDefault("inputs"), INPUT_SCHEMA
        )
        encoded_df = Preprocessor.from_table(inputs_df).transform(dataset)
        return encoded_df.withColumn(
            "features", InputExpressions(encoded_df).vector
        ).drop(INPUTS)


def _as_lists(records: tuple) -> list[list]:
    return [list(astuple(record)) for record in records]


def _build_preprocessor(inputs: list[list]) -> Preprocessor:
    return Preprocessor(tuple(ModelInput(*values) for values in inputs))
