"""Data profiling report: summary tables for charting a transaction history and its feed."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.frames import materialise, run_concurrently
from creditloom.operators.distributions import (
    ValueCounts,
    box_stats,
    correlation_matrix,
    correlation_aggregates,
    density,
    histogram,
)
from creditloom.operators.profiling import (
    column_overview,
    overview_measures,
    per_table,
    volume_report,
)
from creditloom.operators.totals import MaterialisedTotals
from creditloom.schema import CATEGORICAL_COLUMNS, TIME
from creditloom.sources.locations import current
from creditloom.sources.tables import (
    CSV_FORMATS,
    publish_tables,
    read_feed,
    read_published,
    read_transactions,
)

_CORRELATION_COLUMNS = ("amount", "value")

# Group-by columns for the report's aggregations over the history.
_GROUPING_COLUMNS = (*CATEGORICAL_COLUMNS, "fraud_result", TIME, "amount")


def write_report(
    spark: SparkSession,
    transactions: str,
    feed: str,
    output: str,
    exact: bool = True,
    file_format: str = "parquet",
) -> DataFrame:
    """Publish the data profiling report and return its transaction counts.

    The report has the tables ``volumes``, ``columns``, ``amount_histogram``, ``amount_density``,
    ``amount_box`` and ``correlations``. If ``exact`` is false, the density is approximate.

    A Parquet history is scanned four times, but only one scan reads every column. CSV files are
    parsed once, in a pass that also computes missing-value statistics and correlations and
    materialises five columns for two more scans.
    """
    tables = {
        "payments": read_transactions(spark, transactions, file_format),
        "new_payments": read_feed(spark, feed, file_format),
    }
    history = tables["payments"]
    if file_format in CSV_FORMATS:
        agg_exprs = overview_measures(history) + correlation_aggregates(
            _CORRELATION_COLUMNS
        )
        tables["payments"] = MaterialisedTotals(
            history, agg_exprs, kept=_GROUPING_COLUMNS
        )
        history = tables["payments"].rows

    def build_count_tables() -> dict[str, DataFrame]:
        column_stats = materialise(per_table(column_overview, tables))
        return {
            "volumes": volume_report(history, column_stats),
            "columns": column_stats,
        }

    def build_amount_tables() -> dict[str, DataFrame]:
        value_counts = ValueCounts(history, "amount")
        return {
            "amount_histogram": histogram(value_counts, "amount"),
            "amount_density": density(value_counts, "amount", exact=exact),
            "amount_box": box_stats(value_counts, "amount"),
            "correlations": correlation_matrix(
                tables["payments"], _CORRELATION_COLUMNS
            ),
        }

    count_tables, amount_tables = run_concurrently(
        spark, build_count_tables, build_amount_tables
    )
    return publish_tables(count_tables | amount_tables, output)["volumes"]


def read_report_metrics(spark: SparkSession, report_path: str) -> DataFrame:
    """Read a published report as one long-format table of ``section``, ``item`` and ``figure``."""
    version_dir = current(spark, report_path, "report")

    def read_report_table(name: str) -> DataFrame:
        return read_published(spark, version_dir, name)

    box_df = read_report_table("amount_box")
    histogram_df = read_report_table("amount_histogram")
    box_values = box_df.select(*(F.col(name).cast("double") for name in box_df.columns))
    correlation_df = read_report_table("correlations").filter(
        "column_a = 'amount' AND column_b = 'value'"
    )
    sections = [
        (read_report_table("volumes"), "section", "item", "row_count"),
        (
            read_report_table("columns"),
            "'missing'",
            "table_name || '.' || column_name",
            "missing_percent",
        ),
        (histogram_df, "'histogram'", "bin_no", "row_count"),
        (read_report_table("amount_density"), "'density'", "point_no", "density"),
        (
            box_values.unpivot([], box_df.columns, "mark", "figure"),
            "'box'",
            "mark",
            "figure",
        ),
        (histogram_df, "'amount'", "'mean'", "max(mean_amount)"),
        (correlation_df, "'amount'", "'correlation'", "correlation"),
    ]
    section_dfs = (
        df.selectExpr(section_expr, f"string({item_expr})", f"double({value_expr})")
        for df, section_expr, item_expr, value_expr in sections
    )
    return reduce(DataFrame.union, section_dfs).toDF("section", "item", "figure")
