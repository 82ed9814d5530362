"""Command-line interface with one subcommand per job. Options map to the job's parameters."""

import argparse
import logging
from collections.abc import Callable, Sequence
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from creditloom import queries
from creditloom.models.classifiers import STANDARD_CLASSIFIERS
from creditloom.models.registry import load_scorer
from creditloom.models.tuning import LOGISTIC_GRID, TREE_GRID
from creditloom.operators.metrics import METRICS, evaluate
from creditloom.plans import (
    backtest,
    end_to_end,
    explain,
    ingest,
    prepare,
    refresh,
    report,
    retrain,
    score,
    scorecards,
    train,
    validate,
)
from creditloom.schema import LABEL
from creditloom.session import build_session
from creditloom.sources.tables import publish_table
from creditloom.streaming.job import StreamJob
from creditloom.streaming.payments import CustomerFeatures, HourlyVolume, LatestPayments
from creditloom.streaming.requests import DecisionMonitor, RequestScoring
from creditloom.streaming.uploads import UploadIngest

log = logging.getLogger("creditloom")

GRIDS = {"logistic": LOGISTIC_GRID, "trees": TREE_GRID}

OPTIONS = {
    "transactions": {"help": "the transaction history"},
    "history": {"help": "the transaction history before the feed"},
    "feed": {"help": "deliveries of new and corrected transactions"},
    "lines": {"help": "raw CSV files as a table of upload_id, line_no and line"},
    "requests": {
        "help": "scoring requests as a table of request_id, received_at and body"
    },
    "registrations": {"help": "the customer register"},
    "cards": {"help": "the bank cards"},
    "outcomes": {"help": "which borrowers defaulted"},
    "prepared": {"help": "the output of the prepare job"},
    "features": {"help": "the stored feature table"},
    "decisions": {"help": "the stored decision table"},
    "registry": {"help": "the model registry"},
    "release": {"help": "a saved preprocessor with its models"},
    "models": {"help": "a model registry, or a single release"},
    "data-dir": {"help": "a folder of the standard tables"},
    "name": {
        "choices": list(queries.catalogue()),
        "metavar": "NAME",
        "help": "%(choices)s",
    },
    "source": {"help": "the folder to watch"},
    "output": {"help": "where the job publishes its results"},
    "model-name": {"help": f"which model, such as {', '.join(STANDARD_CLASSIFIERS)}"},
    "file-format": {
        "help": "parquet (default), csv, multiline-csv, orc, json or table"
    },
    "as-of": {
        "help": "the ISO time that recency runs to, instead of the latest transaction"
    },
    "cut-off": {"help": "the ISO time from which applicants are held out"},
    "start-at": {
        "choices": end_to_end.STAGES,
        "help": "skip the stages before this one",
    },
    "grid": {"choices": list(GRIDS), "help": "which candidates to try"},
    "folds": {"type": int, "help": "the number of cross-validation folds"},
    "seed": {"type": int, "help": "for all random choices"},
    "explain": {
        "action": argparse.BooleanOptionalAction,
        "help": "write per-input contributions",
    },
    "exact": {
        "action": argparse.BooleanOptionalAction,
        "help": "exact quartiles and density",
    },
    "interval": {
        "help": "keep running with this pause, such as '30 seconds'; else catch up once"
    },
    "files-per-batch": {"type": int, "help": "the most files in one micro-batch"},
}


class Command(NamedTuple):
    """A subcommand: its job, required and optional options, and result summary function."""

    job: Callable
    required: str
    optional: str = ""
    summary: Callable[[Any], DataFrame] | None = None


def tune(spark: SparkSession, grid: str = "logistic", **options) -> DataFrame:
    """Cross-validate a parameter grid on the known outcomes and publish the best model."""
    return train.tune_on_defaults(spark, candidates=GRIDS[grid], **options)


def run_query(spark: SparkSession, name: str, data_dir: str, output: str) -> DataFrame:
    """Run a predefined query and publish the result."""
    return publish_table(queries.catalogue()[name](spark, data_dir), output)


def run_stream(
    job: type[StreamJob],
    spark: SparkSession,
    source: str,
    output: str,
    models: str | None = None,
    model_name: str | None = None,
    interval: str | None = None,
    files_per_batch: int | None = None,
    **settings,
) -> None:
    """Start or resume a streaming job and block until it terminates."""
    scorer_args = [load_scorer(spark, models, model_name)] if models else []
    job(spark, output, *scorer_args, **settings).run(source, interval, files_per_batch)


def _stream_command(
    job: type[StreamJob], required: str = "", optional: str = ""
) -> Command:
    run_job = partial(run_stream, job)
    run_job.__doc__ = job.__doc__
    return Command(
        run_job, f"source {required} output", f"{optional} interval files-per-batch"
    )


def _count_by(column: str) -> Callable[[DataFrame], DataFrame]:
    return lambda df: df.groupBy(column).count().orderBy(column)


def _select_run_metrics(runs: DataFrame) -> DataFrame:
    return runs.orderBy("run_order").select("model_name", *METRICS, "is_best")


def _evaluate_by_split(predictions: DataFrame) -> DataFrame:
    return evaluate(
        predictions.selectExpr("*", f"int(defaulted) AS {LABEL}"), by=["is_test"]
    )


_BANDS = _count_by("risk_category")
_MOVEMENTS = _count_by("movement")
_SCORECARD_OPTIONS = "transactions registrations cards outcomes output"

COMMANDS = {
    "ingest": Command(ingest.ingest_uploads, "lines output"),
    "uploads-to-features": Command(ingest.uploads_to_features, "lines output"),
    "validate-feed": Command(
        ingest.validate_feed, "feed output", "", _count_by("is_valid")
    ),
    "report": Command(
        report.write_report, "transactions feed output", "exact file-format"
    ),
    "prepare": Command(
        prepare.prepare_training_data, "transactions output", "file-format seed"
    ),
    "train": Command(
        train.train_and_select_model, "prepared registry", "seed", _select_run_metrics
    ),
    "train-on-defaults": Command(
        train.train_on_defaults,
        "transactions outcomes output",
        "model-name seed",
        _evaluate_by_split,
    ),
    "train-without-leakage": Command(
        train.train_without_leakage, "transactions output", "seed"
    ),
    "train-and-explain": Command(
        explain.train_and_explain, "transactions requests output", "file-format"
    ),
    "backtest": Command(
        backtest.backtest,
        "transactions requests outcomes cut-off output",
        "",
        _evaluate_by_split,
    ),
    "retrain": Command(
        retrain.retrain_and_promote,
        "history feed outcomes models registry",
        "model-name seed",
        lambda predictions: predictions.select(
            "model_name", "roc_auc", "is_live"
        ).distinct(),
    ),
    "tune": Command(
        tune, "transactions outcomes output", "grid folds", lambda trials: trials
    ),
    "study-scorecards": Command(
        scorecards.study_scorecards,
        _SCORECARD_OPTIONS,
        "seed",
        lambda study: study.report,
    ),
    "points-scorecard": Command(
        scorecards.build_points_scorecard,
        _SCORECARD_OPTIONS,
        "seed",
        lambda out: out["metrics"],
    ),
    "evaluate": Command(
        validate.evaluate_release,
        "transactions outcomes release registry",
        "",
        _select_run_metrics,
    ),
    "validate-model": Command(
        validate.validate_model,
        "transactions outcomes requests models output",
        "model-name",
        lambda validation: validation["risk_bands"],
    ),
    "score-customers": Command(
        score.score_customers,
        "transactions models output",
        "model-name as-of file-format",
        _BANDS,
    ),
    "score-requests": Command(
        score.score_requests, "requests models output", "model-name explain", _BANDS
    ),
    "run-all": Command(
        end_to_end.prepare_train_serve,
        "transactions requests output",
        "start-at file-format explain",
        _BANDS,
    ),
    "merge-feed": Command(
        refresh.merge_feed, "history feed output", "", _count_by("origin")
    ),
    "store-features": Command(
        refresh.store_features, "transactions output", "file-format"
    ),
    "refresh-features": Command(refresh.refresh_features, "history feed features"),
    "score-features": Command(
        refresh.score_features, "features models output", "model-name", _BANDS
    ),
    "refresh-decisions": Command(
        refresh.refresh_decisions, "features models decisions", "model-name", _MOVEMENTS
    ),
    "apply-feed": Command(
        refresh.apply_feed,
        "history feed features models decisions output",
        "model-name",
        _MOVEMENTS,
    ),
    "query": Command(run_query, "name data-dir output"),
    "stream-uploads": _stream_command(UploadIngest),
    "stream-payments": _stream_command(LatestPayments),
    "stream-features": _stream_command(CustomerFeatures),
    "stream-volume": _stream_command(HourlyVolume),
    "stream-scoring": _stream_command(RequestScoring, "models", "model-name explain"),
    "stream-monitor": _stream_command(DecisionMonitor, "models", "model-name"),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the parser for all subcommands. Omitted options fall back to each job's defaults."""
    parser = argparse.ArgumentParser(
        "creditloom", description="Credit scoring jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, dest="command", metavar="JOB")
    for name, command in COMMANDS.items():
        description = command.job.__doc__.replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        for options, is_required in (
            (command.required, True),
            (command.optional, False),
        ):
            for option in options.split():
                subparser.add_argument(
                    f"--{option}", required=is_required, **OPTIONS[option]
                )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. On missing or invalid input, log a one-line error and return exit status 1."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    command = COMMANDS[options.pop("command")]
    try:
        result = command.job(build_session(), **options)
    except (FileNotFoundError, ValueError) as error:
        log.error("%s", error)
        return 1
    if command.summary:
        command.summary(result).show(truncate=False)
    return 0
