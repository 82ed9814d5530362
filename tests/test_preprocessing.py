import math

import numpy as np
import pytest

from creditloom.frames import create_local_df
from creditloom.models.classifiers import Boosted, Logistic
from creditloom.operators import preprocessing
from creditloom.operators.preprocessing import (
    Preprocessor,
    find_missing_features,
    conform_columns,
)
from creditloom.plans.train import fit_release
from tests.support import to_pandas, records


def collect_model_inputs(preprocessor, df) -> list[list[float]]:
    return [row["inputs"] for row in records(preprocessor.transform(df), "id")]


def test_imputes_median_before_standardising(spark):
    rows = [(i, x, 0.1) for i, x in enumerate([1.0, 2.0, 3.0, 10.0, None, math.nan])]
    df = create_local_df(spark, rows, "id int, x double, constant double")
    preprocessor = Preprocessor.fit(df, ["x", "constant"], [])
    x, constant = preprocessor.inputs
    assert (x.fill_value, x.center, x.scale) == (
        2.5,
        3.5,
        pytest.approx(math.sqrt(53 / 6)),
    )
    assert constant.scale == 1
    assert collect_model_inputs(preprocessor, df)[-2:] == [[-1 / x.scale, 0.0]] * 2


def test_one_hot_encodes_unseen_category_as_zeros_and_null_as_mode(spark, tmp_path):
    def make_category_df(*values):
        return create_local_df(spark, enumerate(values), "id int, kind string")

    Preprocessor.fit(make_category_df("b=c", "a", "b=c", None), [], ["kind"]).save(
        spark, str(tmp_path / "p")
    )
    reloaded = Preprocessor.load(spark, str(tmp_path / "p"))
    assert reloaded.names == ["kind=a", "kind=b=c"]
    assert collect_model_inputs(reloaded, make_category_df("a", "b=c", "A", None)) == [
        [1, 0],
        [0, 1],
        [0, 0],
        [0, 1],
    ]


def test_conform_columns_adds_missing_columns_and_preserves_nulls(spark, caplog):
    schema = "customer_id string, amount_std double, other int"
    df = create_local_df(spark, [("ann", None, 1)], schema)
    conformed_df = conform_columns(df, ["customer_id"])
    (row,) = records(conformed_df)
    assert len(row) == 17 and "other" not in row
    assert (row["amount_std"], row["recency"], row["channel_id_mode"]) == (
        None,
        0,
        "missing",
    )
    assert len(find_missing_features(df)) == 15 and "channel_id_mode" in caplog.text
    assert records(conform_columns(conformed_df, ["customer_id"])) == [row]


def test_high_cardinality_column_is_sparse_encoded_after_reload(
    spark, tmp_path, either_join
):
    df = spark.range(20_001).selectExpr(
        "id", "2D AS x", "lpad(id % 20000, 5, '0') AS kind"
    )
    Preprocessor.fit(df, ["x"], ["kind"]).save(spark, str(tmp_path / "p"))
    reloaded = Preprocessor.load(spark, str(tmp_path / "p"))
    assert reloaded.names == ["x", *(f"kind={i:05d}" for i in range(20_000))]
    rows = [(0, 3.0, "19999"), (1, None, "unseen"), (2, 2.0, None)]
    assert collect_model_inputs(
        reloaded, create_local_df(spark, rows, "id int, x double, kind string")
    ) == [
        {"size": 20_001, "indices": [0, 20_000], "values": [1, 1]},
        {"size": 20_001, "indices": [0], "values": [0]},
        {"size": 20_001, "indices": [0, 1], "values": [0, 1]},
    ]


def test_sparse_and_dense_inputs_give_same_scores_and_explanations(
    spark, tmp_path, monkeypatch
):
    df = spark.range(900).selectExpr(
        "string(id) AS customer_id",
        "double(id % 7) AS x",
        "IF(id % 3 = 0, 'common', string(id % 400)) AS kind",
        "int(id % 3 = 0 OR id % 7 > 4) AS label",
    )
    classifiers = {"logistic": Logistic(), "boosted": Boosted(trees=2, max_depth=2)}

    def fit_and_explain(max_dense_indicators: int) -> np.ndarray:
        monkeypatch.setattr(preprocessing, "MAX_DENSE_INDICATORS", max_dense_indicators)
        preprocessor = Preprocessor.fit(df, ["x"], ["kind"])
        release = fit_release(
            preprocessor.transform(df), preprocessor, classifiers, str(tmp_path)
        )
        scorers = map(release.scorer, classifiers)
        results = [
            to_pandas(s.model.explain(s.score(df)), "customer_id") for s in scorers
        ]
        return np.hstack(
            [np.c_[r.risk_probability, np.stack(r.contributions)] for r in results]
        )

    np.testing.assert_allclose(fit_and_explain(100), fit_and_explain(1000), atol=1e-5)
