"""Every query with SQL beside it returns the rows of that SQL: on sample, odd and empty tables."""

import pytest

from creditloom.frames import map_concurrently
from creditloom.queries import (
    explanations,
    features,
    ingestion,
    labels,
    preprocessing,
    profiling,
    refresh,
    scoring,
    streams,
    validation,
)
from tests.support import assert_same_rows, connect_duckdb

MODULES = (
    explanations,
    features,
    ingestion,
    labels,
    preprocessing,
    profiling,
    refresh,
    scoring,
    validation,
)

CASES = {
    query: getattr(module, f"{name.upper()}_SQL")
    for module in MODULES
    for name, query in vars(module).items()
    if getattr(query, "__module__", None) == module.__name__
    and hasattr(module, f"{name.upper()}_SQL")
} | {
    streams.score_request_stream: streams.TIMED_DECISIONS_SQL,
    streams.stream_decision_monitor: streams.DAILY_DECISIONS_SQL,
    streams.stream_merge_payments: refresh.LATEST_DELIVERIES_SQL,
    streams.stream_customer_features: features.CUSTOMER_FEATURES_SQL,
    streams.stream_hourly_volume: streams.HOURLY_VOLUME_SQL,
}


@pytest.fixture(scope="module", params=CASES, ids=lambda query: query.__name__)
def results(request, spark, small_dir, awkward_dir, empty_dir) -> dict:
    """One query's rows and those of its SQL on each set of tables, computed side by side."""
    query = request.param
    folders = {"sample": small_dir, "odd": awkward_dir, "empty": empty_dir}

    def both(data_dir: str) -> tuple:
        expected = connect_duckdb(data_dir).sql(CASES[query]).to_arrow_table()
        return query(spark, data_dir).toArrow(), expected

    return dict(zip(folders, map_concurrently(spark, both, folders.values())))


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
def test_query_matches_its_sql(results, tables):
    assert_same_rows(*results[tables])


@pytest.mark.parametrize("either_join", ["salted"], indirect=True)
@pytest.mark.parametrize(
    "query",
    [
        features.basic_variables,
        ingestion.upload_audit,
        refresh.merge_new_payments,
        refresh.refresh_customer_features,
    ],
    ids=lambda query: query.__name__,
)
def test_query_gives_the_same_rows_when_nothing_fits_a_broadcast(
    spark, awkward_dir, either_join, query
):
    expected = connect_duckdb(awkward_dir).sql(CASES[query]).to_arrow_table()
    assert_same_rows(query(spark, awkward_dir).toArrow(), expected)
