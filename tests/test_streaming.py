"""Streams give the batch result whatever the batch boundaries, stops and replays."""

import itertools
import os
import random

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from creditloom.frames import create_local_df
from creditloom.models.release import Release
from creditloom.queries import explanations, features, ingestion, refresh, streams
from creditloom.schema import TRANSACTION_COLUMNS
from creditloom.sources.tables import load
from creditloom.streaming import batch_table
from creditloom.streaming.batch_table import BatchTable
from creditloom.streaming.payments import CustomerFeatures, HourlyVolume, LatestPayments
from creditloom.streaming.requests import DecisionMonitor, RequestScoring
from creditloom.streaming.uploads import UploadIngest
from tests.awkward_tables import upload_rows
from tests.support import (
    to_pandas,
    assert_same_rows,
    connect_duckdb,
    make_transaction,
    payments,
    records,
)

# Per job: the table that it streams, how to read its result, and the SQL for that result.
JOBS = {
    LatestPayments: (
        "new_payments",
        lambda j: j.transactions.read(),
        refresh.LATEST_DELIVERIES_SQL,
    ),
    HourlyVolume: ("payments", lambda j: j.hours.read(), streams.HOURLY_VOLUME_SQL),
    CustomerFeatures: (
        "payments",
        lambda j: j.features(),
        features.CUSTOMER_FEATURES_SQL,
    ),
    RequestScoring: (
        "api_requests",
        lambda j: j.decisions.read(),
        streams.TIMED_DECISIONS_SQL,
    ),
    DecisionMonitor: ("api_requests", lambda j: j.days(), streams.DAILY_DECISIONS_SQL),
}


def run_batch_without_commit(job, source: str) -> None:
    """Run one batch, and stop after its tables are written but before its progress is logged."""
    write_batch = job.write_batch

    def write_and_stop(batch, batch_id):
        write_batch(batch, batch_id)
        raise InterruptedError("stopped by the test")

    job.write_batch = write_and_stop
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        job.run(source)


@pytest.mark.parametrize("job_class", JOBS, ids=lambda job_class: job_class.__name__)
def test_shuffled_arrival_with_a_stop_and_a_replay(
    spark, awkward_dir, tmp_path, monkeypatch, job_class
):
    monkeypatch.setattr(batch_table, "FOLD_EVERY", 3)
    table, read, sql = JOBS[job_class]
    source = str(tmp_path / "source")
    rows = [
        row.values() for row in load(spark, awkward_dir, table).toArrow().to_pylist()
    ]
    random.Random(0).shuffle(rows)
    scorer = (
        [Release(spark, awkward_dir).scorer("boosted")]
        if table == "api_requests"
        else []
    )

    def new_job():
        return job_class(spark, str(tmp_path / "output"), *scorer)

    def arrive(part: int) -> None:
        arriving = create_local_df(spark, rows[part::4], job_class.schema)
        arriving.coalesce(1).write.mode("append").parquet(source)

    arrive(0)
    new_job().run(source)
    arrive(1)
    run_batch_without_commit(new_job(), source)
    arrive(2)
    arrive(3)
    job = new_job().run(source, files_per_batch=1)
    assert_same_rows(
        read(job).toArrow(), connect_duckdb(awkward_dir).sql(sql).to_arrow_table()
    )
    if job_class is RequestScoring:
        refused = ingestion.validate_requests(spark, awkward_dir).where(
            "status != 'ok'"
        )
        reasons = refused.selectExpr("request_id", "status AS reason", "bad_fields")
        assert_same_rows(
            job.rejects.read().select(reasons.columns).toArrow(), reasons.toArrow()
        )
        in_batch = explanations.explain_request_decisions(spark, awkward_dir)
        assert_same_rows(job.contributions.read().toArrow(), in_batch.toArrow())


def test_streamed_contributions_add_up_to_their_decisions(spark, awkward_dir):
    rows = to_pandas(streams.stream_explained_decisions(spark, awkward_dir))
    cells = rows.groupby(["request_id", "customer_id"])
    log_odds = cells.contribution.sum() + cells.base_value.max()
    assert set(cells.size()) == {28}
    np.testing.assert_allclose(
        1 / (1 + np.exp(-log_odds)), cells.risk_probability.max()
    )


def test_files_are_read_by_their_own_headers_even_in_small_blocks(
    spark, awkward_dir, tmp_path
):
    inbox = tmp_path / "inbox"
    output = str(tmp_path / "output")
    inbox.mkdir()
    by_upload = itertools.groupby(sorted(upload_rows()), key=lambda row: row[0])
    files = {
        upload: [line for *_, line in rows] for upload, rows in by_upload if upload != 9
    }

    def arrive(*uploads: int) -> None:
        for upload in uploads:
            text = ("\r\n" if upload == 1 else "\n").join(files[upload])
            (inbox / f"{upload}.csv").write_bytes(text.encode())

    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    try:
        arrive(3, 1)
        run_batch_without_commit(UploadIngest(spark, output), str(inbox))
        arrive(0, 2, 8)
        job = UploadIngest(spark, output).run(str(inbox))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")

    loaded = job.transactions.read().select(
        "upload_id", "line_no", *TRANSACTION_COLUMNS
    )
    results = {
        ingestion.INGEST_UPLOADS_SQL: loaded,
        ingestion.UPLOAD_REJECTS_SQL: job.rejects.read().drop("source_file"),
        ingestion.UPLOAD_AUDIT_SQL: job.receipts.read().drop("source_file"),
    }
    for sql, found in results.items():
        expected = connect_duckdb(awkward_dir).sql(
            f"SELECT * FROM ({sql}) WHERE upload_id <> 9"
        )
        assert_same_rows(found.toArrow(), expected.to_arrow_table())


def test_a_file_that_was_written_long_before_it_arrives_still_counts(spark, tmp_path):
    inbox = tmp_path / "inbox"
    output = str(tmp_path / "output")
    inbox.mkdir()
    for name, days_old in (("recent", 0), ("old", 400)):
        payments(spark, [make_transaction()]).coalesce(1).write.parquet(
            str(tmp_path / name)
        )
        (file,) = (tmp_path / name).glob("part-*")
        os.utime(file, (0, file.stat().st_mtime - days_old * 86_400))
        file.rename(inbox / f"{name}.parquet")
        job = HourlyVolume(spark, output).run(str(inbox))
    assert [row["row_count"] for row in records(job.hours.read())] == [2]


def test_folding_keeps_every_batch_once_and_few_folders_in_use(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batch_table, "FOLD_EVERY", 2)
    table = BatchTable(
        spark, str(tmp_path), lambda rows: rows.agg(F.sum("bits").alias("bits"))
    )
    with pytest.raises(FileNotFoundError):
        table.read()
    for batch_id in [0, 1, 1, 2, 3, 3, 4, 5, 6, 7, 8]:
        table.write(create_local_df(spark, [(2**batch_id,)], "bits bigint"), batch_id)
        assert table.read().collect() == [(2 ** (batch_id + 1) - 1,)]
        assert len(table.read().inputFiles()) == (batch_id + 1).bit_count()
