"""Read and publish Parquet tables, with CSV support for transactions and customers."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.frames import map_concurrently
from creditloom.functions.numbers import to_exact_int
from creditloom.functions.times import parse_time
from creditloom.schema import (
    DELIVERY_FIELDS,
    TIME,
    TRANSACTION_FIELDS,
    Field,
    require_columns,
)
from creditloom.sources.locations import join_path, current, publishing

# Lossless CSV with RFC 4180 quoting. By default, Spark escapes with backslashes, and on write it
# trims whitespace and truncates timestamps to milliseconds.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
CSV_FORMATS = ("csv", "multiline-csv")


def table_location(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` under ``data_dir``."""
    return join_path(data_dir, f"{name}.parquet")


def read_table(
    spark: SparkSession, location: str, description: str = "table"
) -> DataFrame:
    """Read a Parquet table, resolving a published table to its current version."""
    return spark.read.parquet(current(spark, location, description))


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``."""
    return read_table(spark, table_location(data_dir, name), f"table {name}")


def write_table(frame: DataFrame, folder: str) -> DataFrame:
    """Write ``frame`` as Parquet to a new directory and read it back."""
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def publish_table(frame: DataFrame, location: str) -> DataFrame:
    """Publish ``frame`` as the current version of ``location`` and read it back."""
    with publishing(frame.sparkSession, location) as folder:
        return write_table(frame, folder)


def write_tables(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Run ``write_table`` concurrently, writing each table under its name in ``folder``."""
    spark = next(iter(tables.values())).sparkSession

    def write(name: str) -> DataFrame:
        return write_table(tables[name], join_path(folder, name))

    return dict(zip(tables, map_concurrently(spark, write, tables)))


def publish_tables(
    tables: Mapping[str, DataFrame], location: str
) -> dict[str, DataFrame]:
    """Publish multiple tables as a single version of ``location`` to keep them consistent."""
    with publishing(next(iter(tables.values())).sparkSession, location) as folder:
        return write_tables(tables, folder)


def read_published(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read table ``name`` from the current version ``publish_tables`` wrote to ``location``."""
    return read_table(spark, join_path(current(spark, location), name), f"table {name}")


def write_csv(frame: DataFrame, folder: str) -> None:
    """Write ``frame`` to a new directory as CSV files with a header."""
    frame.write.options(**CSV_OPTIONS).csv(folder)


def read_csv(
    spark: SparkSession, location: str, column_types: Mapping[str, str]
) -> DataFrame:
    """Read and cast the named columns from ``write_csv`` output, preserving empty strings."""
    reader = spark.read.options(
        **CSV_OPTIONS, multiLine=True, lineSep="\n", enforceSchema=False
    )
    raw_df = reader.csv(current(spark, location, "CSV table"))
    require_columns(raw_df, column_types, location)
    return raw_df.select(
        *(F.col(name).cast(dtype) for name, dtype in column_types.items())
    ).fillna("")


def read_transactions(
    spark: SparkSession, location: str, file_format: str = "parquet"
) -> DataFrame:
    """Read typed transactions from trusted files, or a catalogue table if the format is 'table'.

    Columns may use either table column names or source field names. All CSV files must share the
    same header. Empty fields become null and unparseable values fail the job; use
    ``sources.uploads`` for untrusted files.

    The 'multiline-csv' format also supports quoted fields containing line breaks. It is not
    splittable, so 'csv' is faster for large files without such fields.
    """
    return _read_fields(
        spark, location, file_format, TRANSACTION_FIELDS, "transactions"
    )


def read_feed(
    spark: SparkSession, location: str, file_format: str = "parquet"
) -> DataFrame:
    """Read typed feed deliveries in any format supported by ``read_transactions``."""
    return _read_fields(spark, location, file_format, DELIVERY_FIELDS, "feed")


def _read_fields(
    spark: SparkSession,
    location: str,
    file_format: str,
    fields: Sequence[Field],
    description: str,
) -> DataFrame:
    if file_format == "table":
        if not spark.catalog.tableExists(location):
            raise FileNotFoundError(f"No {description} found at {location}")
        raw_df = spark.table(location)
    elif file_format in CSV_FORMATS:
        reader = spark.read.options(**CSV_OPTIONS, enforceSchema=False, mode="FAILFAST")
        raw_df = reader.csv(
            current(spark, location, description),
            multiLine=file_format == "multiline-csv",
        )
    else:
        raw_df = spark.read.format(file_format).load(
            current(spark, location, description)
        )
    renamed_df = raw_df.withColumnsRenamed(
        {field.name: field.column for field in fields}
    )
    require_columns(renamed_df, [TIME], f"the {description} at {location}")
    dtypes = dict(renamed_df.dtypes)
    present_fields = (field for field in fields if field.column in dtypes)
    return renamed_df.select(
        *(_cast_field(f, dtypes[f.column]).alias(f.column) for f in present_fields)
    )


def _cast_field(field: Field, source_type: str) -> Column:
    column = F.col(field.column)
    if source_type == field.data_type:
        return column
    if field.data_type == "timestamp":
        parsed = parse_time(column.cast("string"))
    elif field.data_type == "int":
        parsed = to_exact_int(column.try_cast("double"))
    else:
        parsed = column.try_cast(field.data_type)
    cast_error = F.raise_error(
        F.concat(F.lit(f"Unreadable {field.name}: "), column.cast("string"))
    )
    return F.when(column.isNotNull(), F.coalesce(parsed, cast_error))
