"""Tests for the data report on CSV files, which are profiled during parsing."""

import pytest
from pyspark.sql import functions as F

from creditloom.plans.report import write_report
from creditloom.sources.tables import (
    load,
    read_feed,
    read_published,
    read_transactions,
    write_csv,
)
from tests.support import (
    assert_same_rows,
    deliveries,
    make_delivery,
    make_transaction,
    payments,
)

TABLES = (
    "volumes",
    "columns",
    "amount_histogram",
    "amount_density",
    "amount_box",
    "correlations",
)


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_csv_report_matches_parquet_report(spark, request, tmp_path, tables):
    for name, reader in (("payments", read_transactions), ("new_payments", read_feed)):
        df = load(spark, request.getfixturevalue(tables), name)
        csv_path = f"{tmp_path}/csv/{name}"
        write_csv(df.union(df), csv_path)
        reader(spark, csv_path, "multiline-csv").write.parquet(
            f"{tmp_path}/parquet/{name}"
        )

    def run_report(subdir: str, file_format: str) -> list:
        *inputs, output = (
            f"{tmp_path}/{subdir}/{n}" for n in ("payments", "new_payments", "out")
        )
        write_report(spark, *inputs, output, file_format=file_format)
        return [read_published(spark, output, name).toArrow() for name in TABLES]

    for actual, expected in zip(
        run_report("csv", "multiline-csv"), run_report("parquet", "parquet")
    ):
        assert_same_rows(actual, expected)


@pytest.mark.parametrize("spoilt", ["history", "feed"])
def test_report_fails_on_malformed_value_even_if_column_is_not_stored(
    spark, tmp_path, spoilt
):
    tables = {
        "history": payments(spark, [make_transaction()]),
        "feed": deliveries(spark, [make_delivery(1, "2025-02-01", "T2")]),
    }
    # Inject a synthetic malformed value.
    tables[spoilt] = tables[spoilt].withColumn("value", F.lit("ten"))
    for name, df in tables.items():
        write_csv(df, str(tmp_path / name))
    with pytest.raises(Exception, match="Unreadable Value: ten"):
        write_report(
            spark,
            *(str(tmp_path / name) for name in (*tables, "out")),
            file_format="csv",
        )
    assert not (tmp_path / "out").exists()
