"""Tests for the physical plans of high-volume queries and their handling of data skew."""

import re
from collections.abc import Callable
from functools import partial

import pytest
from pyspark.sql import functions as F

from creditloom.frames import materialise
from creditloom.operators import joins, point_in_time
from creditloom.operators.feed import Upsert
from creditloom.operators.joins import Lookup
from creditloom.operators.splits import stratified_split
from creditloom.plans import refresh, report, score
from creditloom.queries import features, ingestion, scoring
from creditloom.sources.tables import load, table_location, write_csv
from tests.support import deliveries, make_delivery, make_transaction, payments


@pytest.fixture
def plan_of(capsys, many_partitions):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan: str) -> int:
    return plan.count(") Exchange")


@pytest.mark.parametrize(
    "query",
    [features.customer_features, scoring.history_decisions, ingestion.request_features],
    ids=lambda query: query.__name__,
)
def test_query_has_one_shuffle_and_no_python_udfs_or_joins(
    spark, tiny_dir, plan_of, query
):
    plan = plan_of(query(spark, tiny_dir))
    assert count_shuffles(plan) == 1
    assert "Python" not in plan and "Join" not in plan


def test_customer_features_prunes_unused_columns(spark, tiny_dir, plan_of):
    plan = plan_of(features.customer_features(spark, tiny_dir))
    (read_schema,) = [
        line for line in plan.splitlines() if line.startswith("ReadSchema")
    ]
    assert len(read_schema.split(",")) == 6


def test_upload_validation_and_stratified_split_do_not_shuffle(
    spark, tiny_dir, plan_of
):
    labelled_df = load(spark, tiny_dir, "default_labels").dropna()
    assert count_shuffles(plan_of(ingestion.upload_rejects(spark, tiny_dir))) == 0
    assert count_shuffles(plan_of(stratified_split(labelled_df, "defaulted"))) == 0


def test_upsert_does_not_shuffle_history(spark, tiny_dir, plan_of):
    upsert = Upsert(
        load(spark, tiny_dir, "payments"), load(spark, tiny_dir, "new_payments")
    )
    nodes = plan_of(upsert.merged()).split("\n\n")
    assert not [node for node in nodes if count_shuffles(node) and "amount" in node]


@pytest.mark.parametrize("hot", ["agent", None])
@pytest.mark.parametrize("either_join", ["salted"], indirect=True)
def test_salted_join_spreads_hot_key_across_partitions(spark, either_join, hot):
    key = F.when(F.col("id") % 2 == 0, F.lit(hot)).otherwise(F.col("id").cast("string"))
    skewed_df = spark.range(20_000, numPartitions=64).select(key.alias("key"))
    lookup_df = skewed_df.dropna().distinct().withColumn("is_known", F.lit(True))
    joined_df = Lookup(lookup_df, "key").join(skewed_df)
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 20_000 and max(partition_sizes) < 5_000
    assert joined_df.filter("is_known").count() == (20_000 if hot else 10_000)


@pytest.mark.parametrize(("keys", "is_broadcast"), [(10_000, True), (100_000, False)])
def test_short_keys_are_broadcast_only_if_hash_table_fits(
    spark, plan_of, monkeypatch, keys, is_broadcast
):
    """100,000 short keys take 1 MB as raw strings, but about 10 MB as a hash table."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 8 * 1024 * 1024)
    key = F.format_string("t%09d", "id").alias("key")
    lookup = Lookup(spark.range(keys).select(key), "key")
    matched_df = lookup.matching(spark.range(keys - 2, keys + 1000).select(key))
    assert ("BroadcastExchange" in plan_of(matched_df)) == is_broadcast
    assert sorted(row.key for row in matched_df.collect()) == [
        f"t{keys - 2:09d}",
        f"t{keys - 1:09d}",
    ]


def collect_scan_and_shuffle_metrics(
    spark, job: Callable[[], object]
) -> list[tuple[str, int]]:
    """Run ``job`` and return the description and row count of each executed scan and shuffle."""
    store = spark._jsparkSession.sharedState().statusStore()

    def to_list(scala_seq) -> list:
        return list(spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(scala_seq))

    def run_marker_query() -> int:
        spark.range(1).collect()
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return store.executionsList().last().executionId()

    metric_names = dict.fromkeys(["Scan parquet", "Scan csv"], "number of output rows")
    metric_names["Exchange"] = "shuffle records written"
    start_id, metrics = run_marker_query(), {}
    job()
    for execution_id in range(start_id + 1, run_marker_query()):
        values = store.executionMetrics(execution_id).mkString("|").split("|")
        values = dict(entry.split(" -> ") for entry in values if entry)
        for node in to_list(store.planGraph(execution_id).allNodes()):
            for metric in (
                to_list(node.metrics()) if node.name().strip() in metric_names else ()
            ):
                row_count = values.get(str(metric.accumulatorId()))
                if row_count and metric.name() == metric_names[node.name().strip()]:
                    metrics[metric.accumulatorId()] = node.desc(), int(
                        row_count.replace(",", "")
                    )
    return list(metrics.values())


def count_scans(metrics: list[tuple[str, int]], row_count: int) -> int:
    return sum("Scan" in node and count == row_count for node, count in metrics)


@pytest.mark.parametrize("either_join", ["salted"], indirect=True)
def test_feed_shuffles_only_candidate_rows_without_broadcast(
    spark, tmp_path, either_join
):
    history_dir, feed_dir, features_dir, merged_dir = (
        str(tmp_path / name) for name in "hfsm"
    )
    rows = [
        make_transaction(f"c{i % 1000}", transaction_id=f"t{i}") for i in range(5000)
    ]
    payments(spark, rows).write.parquet(history_dir)
    deliveries(spark, [make_delivery(1, "2025-02-01", "t7", "c8")]).write.parquet(
        feed_dir
    )
    refresh.store_features(spark, history_dir, features_dir)
    jobs = [
        (refresh.refresh_features, features_dir, 2),
        (refresh.merge_feed, merged_dir, 3),
    ]
    for job, output_dir, expected_scans in jobs:
        metrics = collect_scan_and_shuffle_metrics(
            spark, partial(job, spark, history_dir, feed_dir, output_dir)
        )
        assert count_scans(metrics, len(rows)) == expected_scans
        shuffle_pattern = re.compile("Exchange.*(transaction|customer)_id")
        assert (
            0
            < sum(count for node, count in metrics if shuffle_pattern.match(node))
            < 100
        )


def test_report_scans_history_four_times(spark, tiny_dir, tmp_path):
    input_paths = (
        table_location(tiny_dir, name) for name in ("payments", "new_payments")
    )
    metrics = collect_scan_and_shuffle_metrics(
        spark, lambda: report.write_report(spark, *input_paths, str(tmp_path))
    )
    assert count_scans(metrics, load(spark, tiny_dir, "payments").count()) == 4


def test_csv_report_scans_history_three_times_and_feed_once(spark, tiny_dir, tmp_path):
    tables = {
        str(tmp_path / t): load(spark, tiny_dir, t)
        for t in ("payments", "new_payments")
    }
    for path, df in tables.items():
        write_csv(df, path)
    job = partial(
        report.write_report, spark, *tables, str(tmp_path / "out"), file_format="csv"
    )
    metrics = collect_scan_and_shuffle_metrics(spark, job)
    assert [count_scans(metrics, df.count()) for df in tables.values()] == [3, 1]


def test_requests_are_shuffled_once_for_all_outputs(spark, tiny_dir, tmp_path):
    args = table_location(tiny_dir, "api_requests"), tiny_dir, str(tmp_path), "boosted"
    metrics = collect_scan_and_shuffle_metrics(
        spark, lambda: score.score_requests(spark, *args)
    )
    assert sum("Exchange" in node for node, _ in metrics) == 1


def make_hourly_payments(spark, num_hours: int, customer_id_expr: str):
    """Return ``num_hours`` hourly payments and an as-of row per customer after the last payment."""
    history_df = spark.range(num_hours, numPartitions=4).selectExpr(
        f"string({customer_id_expr}) AS customer_id",
        "timestamp_seconds(id * 3600) AS transaction_start_time",
        *(
            "1D AS amount",
            "1D AS value",
            "'loan' AS product_category",
            "'app' AS channel_id",
        ),
    )
    as_of = F.timestamp_seconds(F.lit(num_hours * 3600)).alias("at")
    return history_df, materialise(history_df.select("customer_id", as_of).distinct())


def test_features_as_of_shuffles_payments_about_once(spark):
    history_df, as_of_df = make_hourly_payments(spark, 100_000, "id % 20020")
    metrics = collect_scan_and_shuffle_metrics(
        spark,
        lambda: point_in_time.features_as_of(history_df, as_of_df, "at").toArrow(),
    )
    shuffle_pattern = re.compile("Exchange.*customer_id")
    largest, *others = sorted(
        (n for node, n in metrics if shuffle_pattern.match(node)), reverse=True
    )
    assert largest == 100_000 + 20_020 and sum(others) < 12 * 20_020


def test_step_assignment_spreads_skewed_customer_across_partitions(
    spark, many_partitions
):
    history_df, as_of_df = make_hourly_payments(spark, 20_000, "IF(id % 2 = 0, -1, id)")
    steps_df = as_of_df.select("customer_id", F.unix_micros("at").alias("step"))
    counts_df = (
        point_in_time._with_steps(history_df, steps_df)
        .groupBy(F.spark_partition_id())
        .count()
    )
    partition_sizes = [row["count"] for row in counts_df.collect()]
    assert sum(partition_sizes) == 20_000 and max(partition_sizes) < 5_000
