"""End-to-end tests for the batch jobs, covering CLI invocation, chained jobs and reruns."""

import inspect
import json

import numpy as np
import pytest
from pyspark.sql import Row

from creditloom import cli
from creditloom.models.classifiers import Forest, Logistic
from creditloom.models.registry import Registry, select_best_model, load_scorer
from creditloom.models.release import Release
from creditloom.plans import refresh
from creditloom.plans.end_to_end import prepare_train_serve
from creditloom.plans.prepare import PreparedData, prepare_training_data
from creditloom.plans.score import score_customers, score_requests
from creditloom.plans.train import (
    train_and_select_model,
    train_without_leakage,
    tune_on_defaults,
)
from creditloom.queries import preprocessing, profiling, scoring, validation
from creditloom.schema import TRANSACTION_FIELDS
from creditloom.sources.tables import (
    load,
    read_published,
    read_table,
    table_location,
    write_csv,
)
from tests.support import (
    FAST_CLASSIFIERS,
    to_pandas,
    assert_same_rows,
    connect_duckdb,
    collect_by_key,
    pairwise_auc,
    records,
)


def run(job: str, **options) -> int:
    flags = [f"--{name.replace('_', '-')}={value}" for name, value in options.items()]
    return cli.main([job, *flags])


@pytest.fixture(scope="module")
def served(spark, small_dir, tmp_path_factory):
    """Run the prepare, train and score stages and return the output directory and decisions."""
    output = str(tmp_path_factory.mktemp("served"))
    inputs = [table_location(small_dir, name) for name in ("payments", "api_requests")]
    return (
        output,
        prepare_train_serve(
            spark, *inputs, output, classifiers=FAST_CLASSIFIERS
        ).toArrow(),
    )


def test_prepare_from_csv_publishes_consistent_outputs(spark, tiny_dir, tmp_path):
    column_mapping = {field.column: field.name for field in TRANSACTION_FIELDS}
    write_csv(
        load(spark, tiny_dir, "payments").withColumnsRenamed(column_mapping),
        str(tmp_path / "csv"),
    )
    result_df = prepare_training_data(
        spark, str(tmp_path / "csv"), str(tmp_path / "out"), "csv"
    )
    prepared = PreparedData(spark, str(tmp_path / "out"))

    assert len(prepared.customers().columns) == 21
    assert_same_rows(
        prepared.customers().toArrow(), result_df.drop("segment").toArrow()
    )
    assert sum(
        row["share"] for row in records(prepared.label_balance())
    ) == pytest.approx(1)
    training_set = to_pandas(prepared.training_set(), "customer_id")
    assert (
        training_set.label.tolist()
        == to_pandas(result_df, "customer_id").is_high_risk.tolist()
    )
    matrix_entries = to_pandas(
        preprocessing.design_matrix(spark, tiny_dir), "customer_id", "input_name"
    )
    matrix = matrix_entries.input_value.unstack()[prepared.preprocessor().names]
    np.testing.assert_allclose(np.stack(training_set.inputs), matrix, atol=1e-9)


def test_served_model_predictions_agree_with_training_segments(spark, served):
    output, table = served
    decisions = table.to_pandas()
    runs = to_pandas(Registry(spark, f"{output}/registry").runs(), "run_order")
    assert (runs.roc_auc > 0.95).all() and (runs.accuracy > 0.95).all()
    assert set(decisions.model_name) == {runs.model_name[runs.roc_auc.idxmax()]}
    assert (
        (decisions.risk_probability > 0.5) == (decisions.nearest_segment == 1)
    ).mean() >= 0.9
    assert read_published(spark, f"{output}/scored", "rejects").count() > 0


def test_restart_at_score_stage_reproduces_decisions_without_history(
    spark, small_dir, served
):
    output, expected = served
    requests_path = table_location(small_dir, "api_requests")
    result_df = prepare_train_serve(
        spark, "no longer there", requests_path, output, start_at="score"
    )
    assert_same_rows(result_df.toArrow(), expected)


def test_retraining_preserves_earlier_runs_and_any_model_can_be_served(
    spark, tiny_dir, served, tmp_path
):
    prepared_path = f"{served[0]}/prepared"
    registry_path = str(tmp_path / "registry")
    train_and_select_model(
        spark, prepared_path, registry_path, {"only": Logistic(c=0.1)}
    )
    report = to_pandas(
        train_and_select_model(spark, prepared_path, registry_path, FAST_CLASSIFIERS),
        "run_order",
    )
    assert (
        report.model_name.tolist() == list(FAST_CLASSIFIERS)
        and report.is_best.sum() == 1
    )
    num_customers = PreparedData(spark, prepared_path).training_set().count()
    assert set(report.test_rows) == {-(-num_customers // 5)}
    assert set(report.train_rows + report.test_rows) == {num_customers}
    runs = collect_by_key(Registry(spark, registry_path).runs(), "model_name")
    assert dict(runs["only"]["parameters"])["c"] == "0.1"
    assert load_scorer(spark, runs["only"]["release"]).name == "only"

    keys = ["request_id", "customer_id"]
    output = str(tmp_path / "scored")
    for name in FAST_CLASSIFIERS:
        decisions_df = score_requests(
            spark, f"{tiny_dir}/api_requests.parquet", registry_path, output, name
        )
        contributions = to_pandas(
            read_published(spark, output, "contributions")
        ).groupby(keys)
        total = contributions.contribution.sum() + contributions.base_value.max()
        probabilities = total if name == "forest" else 1 / (1 + np.exp(-total))
        np.testing.assert_allclose(
            probabilities, to_pandas(decisions_df, *keys).risk_probability, atol=1e-9
        )


@pytest.mark.parametrize(
    "candidates",
    [
        [Logistic(c=1e-6), Logistic(c=0.1)],
        [Forest(1, max_depth=1), Forest(10, max_depth=3)],
    ],
    ids=["logistic", "trees"],
)
def test_tuning_saves_best_candidate_for_scoring(
    spark, small_dir, tmp_path, candidates
):
    history_path, outcomes_path = (
        table_location(small_dir, n) for n in ("payments", "default_labels")
    )
    release_path = str(tmp_path / "release")
    output = str(tmp_path / "decisions")
    trials_df = tune_on_defaults(
        spark, history_path, outcomes_path, release_path, candidates, folds=2
    )
    best_trial = trials_df.where("is_best").first()
    (saved_model,) = Release(spark, release_path).catalogue.values()
    assert (saved_model.model_name, json.loads(saved_model.settings)) == (
        best_trial.model_name,
        best_trial.settings,
    )
    decisions_df = score_customers(spark, history_path, release_path, output)
    labelled = to_pandas(
        decisions_df.join(read_table(spark, outcomes_path).dropna(), "customer_id")
    )
    assert (
        pairwise_auc(labelled.defaulted, labelled.risk_probability) > best_trial.min_auc
    )


def test_train_without_leakage_publishes_holdout_metrics(spark, tiny_dir, tmp_path):
    predictions_df = train_without_leakage(
        spark, table_location(tiny_dir, "payments"), str(tmp_path)
    )
    holdout = to_pandas(predictions_df.where("is_test"))
    (metrics,) = records(read_table(spark, str(tmp_path / "metrics")))
    assert metrics["accuracy"] == pytest.approx(
        (holdout.prediction == holdout.is_high_risk).mean()
    )
    auc = pairwise_auc(holdout.is_high_risk, holdout.risk_probability)
    assert metrics["roc_auc"] == pytest.approx(auc)


def test_select_best_model_returns_first_with_highest_auc():
    def select_by_auc(*aucs):
        return select_best_model(
            {f"m{i}": Row(roc_auc=auc) for i, auc in enumerate(aucs)}
        )

    assert select_by_auc(None, 0.7, 0.9, 0.9) == "m2"
    assert select_by_auc(None, 0.0) is None


def test_applying_feed_is_idempotent(spark, awkward_dir, tmp_path):
    history_path, feed_path = (
        table_location(awkward_dir, name) for name in ("payments", "new_payments")
    )
    merged_path, features_path, decisions_path = (
        str(tmp_path / name) for name in ("m", "f", "d")
    )
    model_options = {"models": awkward_dir, "model_name": "boosted"}
    assert run("store-features", transactions=history_path, output=features_path) == 0
    assert (
        run(
            "score-features",
            features=features_path,
            output=decisions_path,
            **model_options,
        )
        == 0
    )

    def apply_feed(source_path: str):
        assert (
            run(
                "refresh-features",
                history=source_path,
                feed=feed_path,
                features=features_path,
            )
            == 0
        )
        assert (
            run("merge-feed", history=source_path, feed=feed_path, output=merged_path)
            == 0
        )
        changes = collect_by_key(
            refresh.refresh_decisions(
                spark, features_path, decisions=decisions_path, **model_options
            )
        )
        table_paths = (merged_path, features_path, decisions_path)
        tables = [
            read_table(spark, path).drop("origin").toArrow() for path in table_paths
        ]
        return {customer: row["movement"] for customer, row in changes.items()}, tables

    changes, first_run_tables = apply_feed(history_path)
    assert (changes["moves away"], changes["newcomer"]) == ("removed", "added")
    for source_path in (merged_path, history_path):
        changes, rerun_tables = apply_feed(source_path)
        assert set(changes.values()) == {"same"}
        for actual, expected in zip(rerun_tables, first_run_tables):
            assert_same_rows(actual, expected)


def test_apply_feed_job_updates_all_stored_tables(spark, awkward_dir, tmp_path):
    history_path, feed_path = (
        table_location(awkward_dir, name) for name in ("payments", "new_payments")
    )
    merged_path, features_path, decisions_path = (
        str(tmp_path / name) for name in ("m", "f", "d")
    )
    model_options = {"models": awkward_dir, "model_name": "boosted"}
    path_options = {
        "feed": feed_path,
        "features": features_path,
        "decisions": decisions_path,
        "output": merged_path,
    }
    assert run("store-features", transactions=history_path, output=features_path) == 0
    assert (
        run(
            "score-features",
            features=features_path,
            output=decisions_path,
            **model_options,
        )
        == 0
    )
    for source_path in (history_path, merged_path):
        assert (
            run("apply-feed", history=source_path, **path_options, **model_options) == 0
        )
        recomputed_df = score_customers(
            spark, merged_path, output=str(tmp_path / "afresh"), **model_options
        )
        assert_same_rows(
            read_table(spark, decisions_path).toArrow(), recomputed_df.toArrow()
        )


def test_validate_model_outputs_match_reference_sql(spark, awkward_dir, tmp_path):
    tables = {
        "transactions": "payments",
        "outcomes": "default_labels",
        "requests": "api_requests",
    }
    inputs = {
        option: table_location(awkward_dir, name) for option, name in tables.items()
    }
    model_options = {"models": awkward_dir, "model_name": "boosted"}
    assert run("validate-model", output=tmp_path, **inputs, **model_options) == 0
    calibration_sql = (
        f"FROM ({validation.MODEL_CALIBRATION_SQL}) WHERE model_name = 'boosted'"
    )
    reference_queries = {
        "risk_bands": scoring.RISK_BAND_SUMMARY_SQL,
        "calibration": f"SELECT * EXCLUDE (model_name) {calibration_sql}",
        "cutoffs": validation.APPROVAL_CUTOFFS_SQL,
        "score_stability": validation.SCORE_STABILITY_SQL,
        "feature_drift": profiling.SERVING_DRIFT_SQL,
    }
    for name, sql in reference_queries.items():
        published = read_published(spark, str(tmp_path), name).toArrow()
        assert_same_rows(
            published, connect_duckdb(awkward_dir).sql(sql).to_arrow_table()
        )


@pytest.mark.parametrize("job", cli.COMMANDS)
def test_subcommand_options_match_job_signature(job):
    function, required, optional, _ = cli.COMMANDS[job]
    for options in (required, f"{required} {optional}"):
        inspect.signature(function).bind(
            None, **dict.fromkeys(options.replace("-", "_").split())
        )


def test_query_job_publishes_named_query(spark, awkward_dir, tmp_path):
    assert (
        run("query", name="category_shift", data_dir=awkward_dir, output=tmp_path) == 0
    )
    expected = profiling.category_shift(spark, awkward_dir).toArrow()
    assert_same_rows(read_table(spark, str(tmp_path)).toArrow(), expected)


def test_report_job_publishes_expected_tables(spark, awkward_dir, tmp_path):
    history_path, feed_path = (
        table_location(awkward_dir, name) for name in ("payments", "new_payments")
    )
    assert (
        run("report", transactions=history_path, feed=feed_path, output=tmp_path) == 0
    )
    row_counts = {
        "columns": 29,
        "amount_histogram": 100,
        "amount_density": 200,
        "amount_box": 1,
    }
    for name, row_count in (row_counts | {"correlations": 4}).items():
        assert read_published(spark, str(tmp_path), name).count() == row_count


def test_missing_inputs_and_models_are_reported(spark, tiny_dir, tmp_path, caplog):
    missing_path = tmp_path / "absent"
    history_path = table_location(tiny_dir, "payments")
    score_options = {"transactions": history_path, "output": tmp_path / "out"}
    error_cases = {
        "No transactions": (
            "prepare",
            {"transactions": missing_path, "output": tmp_path},
        ),
        "No prepared training data": (
            "train",
            {"prepared": missing_path, "registry": tmp_path},
        ),
        "No saved release": (
            "score-customers",
            {"models": missing_path, **score_options},
        ),
        "Name one of the models": (
            "score-customers",
            {"models": tiny_dir, **score_options},
        ),
        "No model 'x'": (
            "score-customers",
            {"models": tiny_dir, "model_name": "x", **score_options},
        ),
        "No stream input": (
            "stream-volume",
            {"source": missing_path, "output": tmp_path},
        ),
    }
    for message, (job, options) in error_cases.items():
        assert run(job, **options) == 1
        assert message in caplog.text
    assert not list(tmp_path.iterdir())
