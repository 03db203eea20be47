"""Writers: Parquet tables, single-file CSV reports, JSON metric records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet, replacing whatever was at ``path``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def store_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet (overwriting) and read it back."""
    write_parquet(df, path)
    return df.sparkSession.read.parquet(path)


def write_single_csv(report: DataFrame, path: str) -> str:
    """Write a small, ordered report as exactly one CSV file with a header.

    ``coalesce(1)`` keeps the sort order of an ordered report and avoids a
    new shuffle; it is meant for aggregated reports, never row-level data.
    Nulls are written as empty fields.
    """
    (
        report.coalesce(1)
        .write.mode("overwrite")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("escape", '"')
        .csv(path)
    )
    return path


# A file with line breaks in its fields is read by one task, so no file holds more rows.
CSV_FILE_ROWS = 100_000


def write_table_csv(df: DataFrame, path: str) -> str:
    """Write any table as CSV files with headers that keep every value.

    Null is an unquoted empty field, empty text a quoted one. All columns are
    written as text, timestamps to the microsecond.
    """
    text = df.select(*[df[f"`{c}`"].cast("string").alias(c) for c in df.columns])
    text.write.option("maxRecordsPerFile", CSV_FILE_ROWS).csv(path, header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    return path


def read_report_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a report written by :func:`write_single_csv`, header included."""
    return spark.read.csv(path, header=True, inferSchema=False, multiLine=True, escape='"')


def write_json_record(df: DataFrame, path: str) -> str:
    """Write a metrics record (a few rows) as JSON, replacing earlier output."""
    df.coalesce(1).write.mode("overwrite").json(path)
    return path
