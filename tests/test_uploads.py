"""Test upload ingestion with synthetic valid and malformed CSV lines."""

from creditloom.frames import create_local_df
from creditloom.plans.ingest import (
    ingest_uploads,
    read_ingested_table,
    uploads_to_features,
)
from creditloom.sources.tables import read_published, read_transactions, write_csv
from creditloom.sources.uploads import accepted_records, check_lines, rejected_records
from creditloom.streaming.uploads import UploadIngest
from tests.awkward_tables import LINES_SCHEMA
from tests.support import (
    SAMPLE_TRANSACTION,
    assert_same_rows,
    make_transaction,
    payments,
    records,
)

HEADER = ",".join(SAMPLE_TRANSACTION)


def record(**overrides) -> str:
    return ",".join(map(str, (SAMPLE_TRANSACTION | overrides).values()))


def uploads(spark, files: dict[int, list[str]]):
    rows = [
        (upload_id, *line)
        for upload_id, lines in files.items()
        for line in enumerate(lines, 1)
    ]
    return create_local_df(spark, rows, LINES_SCHEMA)


def test_rejected_records_report_first_matching_reason(spark, either_join):
    expected = {
        record() + ",": ("bad_shape", ""),
        record(CustomerId='"open'): ("bad_shape", ""),
        record(CustomerId='a"b', Amount="x"): ("bad_shape", ""),
        " ": ("bad_shape", ""),
        record(CustomerId='""', Amount=" 1"): ("bad_fields", "Amount,CustomerId"),
        record(FraudResult="1.0"): ("bad_fields", "FraudResult"),
        HEADER: ("bad_fields", "Amount,FraudResult,TransactionStartTime,Value"),
    }
    files = {
        1: [HEADER, record(), "", *expected],
        2: [HEADER.replace("Value", "Value "), "a,b"],
    }
    rejects = records(rejected_records(check_lines(uploads(spark, files))))
    actual = {row["line"]: (row["reason"], row["bad_fields"]) for row in rejects}
    assert actual == expected | {"a,b": ("bad_header", "")}


def test_duplicate_header_uses_first_column_and_values_are_not_trimmed(spark):
    line = "5," + record(CustomerId='" a,""b"" "', Amount="junk", FraudResult="")
    (row,) = records(
        accepted_records(check_lines(uploads(spark, {1: ["Amount," + HEADER, line]})))
    )
    assert (row["amount"], row["customer_id"], row["fraud_result"]) == (
        5.0,
        ' a,"b" ',
        None,
    )
    assert row["country_code"] == "007"


def test_ingest_uploads_is_idempotent(spark, tmp_path):
    first_upload = {1: [HEADER, record(), record(), "bad"]}
    output_dir = str(tmp_path / "loaded")
    for i, files in enumerate(
        [first_upload, first_upload | {2: [HEADER, record()]}, first_upload]
    ):
        lines_path = str(tmp_path / f"lines-{i}")
        uploads(spark, files).write.parquet(lines_path)
        ingested_df = ingest_uploads(spark, lines_path, output_dir)
    assert sorted(ingested_df.select("upload_id", "line_no").collect()) == [
        (1, 2),
        (1, 3),
        (2, 2),
    ]
    assert [
        row["line"]
        for row in records(read_ingested_table(spark, output_dir, "rejects"))
    ] == ["bad"]
    assert read_ingested_table(spark, output_dir, "receipts").count() == 2


def test_reingestion_adds_new_lines_and_quarantines_changed_lines(
    spark, tmp_path, either_join
):
    full_df = uploads(
        spark, {1: [HEADER, record(), record(Amount=2), "bad", record(Amount=5)]}
    )
    changed_df = uploads(spark, {1: [HEADER, record(Amount=9)]})
    batches = [
        full_df.filter("line_no <= 2"),
        full_df.filter("line_no > 3"),
        full_df,
        changed_df,
        changed_df,
    ]
    output_dir = str(tmp_path / "loaded")
    for i, lines_df in enumerate(batches):
        lines_df.write.parquet(str(tmp_path / f"lines-{i}"))
        ingested_df = ingest_uploads(spark, str(tmp_path / f"lines-{i}"), output_dir)
    assert sorted(ingested_df.select("line_no", "amount").collect()) == [
        (2, 10),
        (3, 2),
        (5, 5),
    ]
    rejects_df = read_ingested_table(spark, output_dir, "rejects").select(
        "line_no", "reason"
    )
    assert sorted(rejects_df.collect()) == [(2, "changed"), (4, "bad_shape")]
    (audit_row,) = records(read_ingested_table(spark, output_dir, "receipts"))
    assert (audit_row["header_ok"], audit_row["accepted"], audit_row["rejected"]) == (
        True,
        3,
        2,
    )


def test_uploads_to_features_publishes_rejected_records(spark, tmp_path):
    lines_path = str(tmp_path / "lines")
    output_dir = str(tmp_path / "features")
    uploads(spark, {1: [HEADER, record(), record(Amount="x")]}).write.parquet(
        lines_path
    )
    assert [
        row["frequency"]
        for row in records(uploads_to_features(spark, lines_path, output_dir))
    ] == [1]
    (reject,) = records(read_published(spark, output_dir, "rejects"))
    assert (reject["line"], reject["bad_fields"]) == (record(Amount="x"), "Amount")


def test_stream_matches_batch_on_byte_order_mark_after_empty_first_run(spark, tmp_path):
    source_dir = tmp_path / "in box"
    output_dir = str(tmp_path / "output")
    source_dir.mkdir()
    empty_df = UploadIngest(spark, output_dir).run(str(source_dir)).transactions.read()
    assert empty_df.count() == 0 and "amount" in empty_df.columns

    files = {
        1: ["\ufeff" + HEADER, record()],
        2: [f"\ufeffNote,{HEADER}", f",{record()}"],
    }
    for upload_id, lines in files.items():
        (source_dir / f"{upload_id}.csv").write_bytes("\n".join(lines).encode())
    job = UploadIngest(spark, output_dir).run(str(source_dir))
    validated_df = check_lines(uploads(spark, files))
    for table, filter_fn in (
        (job.transactions, accepted_records),
        (job.rejects, rejected_records),
    ):
        assert (
            records(table.read().drop("source_file"))
            == records(filter_fn(validated_df))
            != []
        )


def test_multiline_csv_preserves_quoted_line_breaks(spark, tmp_path):
    texts = ["two\nlines", 'a "b",\r\nc', "\n", " plain "]
    history_df = payments(
        spark, [make_transaction(product_category=text) for text in texts]
    ).coalesce(1)
    write_csv(history_df, str(tmp_path / "csv"))
    actual_df = read_transactions(spark, str(tmp_path / "csv"), "multiline-csv")
    assert_same_rows(actual_df.toArrow(), history_df.toArrow())
