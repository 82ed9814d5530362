"""Test that MLlib stages match the equivalent functions, including after a save/load round trip."""

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import vector_to_array

from creditloom.models import stages
from creditloom.operators import features
from creditloom.operators.preprocessing import Preprocessor
from creditloom.operators.segmentation import segment_customers
from creditloom.queries.training import model_roundtrip
from creditloom.sources.tables import load
from tests.support import to_pandas, assert_same_rows, pairwise_auc


def test_reloaded_transformers_preserve_params(spark, awkward_dir, tmp_path):
    history_df = load(spark, awkward_dir, "payments")
    cases = [
        (
            stages.RfmTransformer("2025-03-01", "calendar"),
            features.rfm,
            ("2025-03-01", "calendar"),
        ),
        (stages.ProfileTransformer(), features.customer_profile, ()),
    ]
    for stage, reference_fn, args in cases:
        stage.save(str(tmp_path / stage.uid))
        actual_df = type(stage).load(str(tmp_path / stage.uid)).transform(history_df)
        assert_same_rows(actual_df.toArrow(), reference_fn(history_df, *args).toArrow())


def test_reloaded_pipeline_fitted_on_history_transforms_new_payments(
    spark, awkward_dir, tmp_path
):
    history_df, new_df = (
        load(spark, awkward_dir, name) for name in ("payments", "new_payments")
    )
    pipeline_stages = [
        stages.FeatureTransformer(),
        stages.RiskLabeller(),
        stages.InputEncoder(),
    ]
    Pipeline(stages=pipeline_stages).fit(history_df).save(str(tmp_path / "chain"))
    actual_df = PipelineModel.load(str(tmp_path / "chain")).transform(new_df)
    actual = to_pandas(
        actual_df.withColumn("features", vector_to_array("features")), "customer_id"
    )

    train_features, new_features = map(features.customer_features, (history_df, new_df))
    expected_df = Preprocessor.fit(train_features).transform(
        segment_customers(train_features).label(new_features)
    )
    expected = to_pandas(expected_df, "customer_id")
    assert actual[["segment", "is_high_risk"]].equals(
        expected[["segment", "is_high_risk"]]
    )
    np.testing.assert_allclose(
        np.stack(actual.features), np.stack(expected.inputs), atol=1e-9
    )


def test_reloaded_classifier_predicts_out_of_time_labels(spark, small_dir):
    scored = to_pandas(model_roundtrip(spark, small_dir))
    assert pairwise_auc(scored.is_high_risk, scored.risk_probability) > 0.95
