from types import SimpleNamespace

import pytest

from creditloom.frames import collect_bounded, get_checkpoint_dir, create_local_df
from creditloom.schema import TRANSACTION_FIELDS
from creditloom.sources.locations import publishing
from creditloom.sources.tables import (
    publish_table,
    read_csv,
    read_table,
    read_transactions,
    write_csv,
)
from tests.support import (
    assert_same_rows,
    make_transaction,
    payments,
    records,
    parse_utc,
)


def test_publish_overwrites_table_only_on_success(spark, tmp_path):
    location = str(tmp_path / "table")
    with pytest.raises(FileNotFoundError):
        read_table(spark, location)
    publish_table(spark.range(1), location)
    with pytest.raises(InterruptedError), publishing(spark, location) as staging_dir:
        spark.range(2).write.parquet(staging_dir)
        raise InterruptedError
    assert read_table(spark, location).count() == 1
    publish_table(spark.range(3), location)
    assert read_table(spark, location).count() == 3


def test_uncommitted_table_is_not_readable(spark, tmp_path):
    with pytest.raises(InterruptedError), publishing(
        spark, str(tmp_path)
    ) as staging_dir:
        spark.range(2).write.parquet(staging_dir)
        raise InterruptedError
    with pytest.raises(FileNotFoundError):
        read_table(spark, str(tmp_path))


def test_csv_round_trip_preserves_special_characters_and_precision(spark, tmp_path):
    texts = [
        " a ",
        'b,"c"',
        "",
        "#d",
        "e\\",
        '\\"',
        "f\ng",
        "h\r\ni",
        "café",
        "null",
        '""',
    ]
    numbers = [0.1 + 0.2, None, -1e-300, 1e21]
    rows = [(text, numbers[i % 4]) for i, text in enumerate(texts)]
    df = create_local_df(spark, rows, "text string, number double")
    write_csv(df.select("number", "text"), str(tmp_path / "csv"))
    actual_df = read_csv(
        spark, str(tmp_path / "csv"), {"text": "string", "number": "double"}
    )
    assert records(actual_df, "text") == records(df, "text")


def test_read_transactions_matches_for_csv_and_catalog_table(spark, tmp_path):
    rows = [
        make_transaction(
            " ann", "2025-01-01T23:59:59.5", None, product_category='a,"b"'
        ),
        make_transaction(None),
    ]
    df = payments(spark, rows)
    csv_names = {field.column: field.name for field in TRANSACTION_FIELDS}
    write_csv(
        df.select(*df.columns[::-1]).withColumnsRenamed(csv_names),
        str(tmp_path / "csv"),
    )
    df.createOrReplaceTempView("two_payments")
    for source in [(str(tmp_path / "csv"), "csv"), ("two_payments", "table")]:
        assert_same_rows(read_transactions(spark, *source).toArrow(), df.toArrow())


def test_missing_or_invalid_transaction_files_raise_clear_errors(spark, tmp_path):
    def read_csv_text(text: str):
        path = tmp_path / f"{len(text)}.csv"
        path.write_text(text)
        return records(read_transactions(spark, str(path), "csv"))

    (row,) = read_csv_text("TransactionStartTime\n2025-01-02")
    assert row["transaction_start_time"] == parse_utc("2025-01-02")
    with pytest.raises(FileNotFoundError, match="No transactions"):
        read_transactions(spark, str(tmp_path / "absent.csv"), "csv")
    with pytest.raises(ValueError, match="transaction_start_time"):
        read_csv_text("CustomerId,Amount\nann,1")
    with pytest.raises(Exception, match="Unreadable TransactionStartTime: soon"):
        read_csv_text("TransactionStartTime\nsoon")


def test_collect_bounded_raises_when_row_limit_is_exceeded(spark):
    assert len(collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="at most 3 rows"):
        collect_bounded(spark.range(4), 3, "rows")


def test_checkpoint_dir_is_required_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
