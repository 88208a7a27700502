"""Daily CSV snapshots: one folder per dataset, one file set per day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagetables.functions.columns import snapshot_name

# Writer options that keep cell text exactly: padding and double spaces kept,
# quotes doubled, empty strings written as nothing.
CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "nullValue": "",
    "encoding": "UTF-8",
    "lineSep": "\n",
}

SNAPSHOT = "snapshot"


def write_csv_snapshot(df: DataFrame, root: str, dataset: str, columns, days=()) -> None:
    """Write ``df``'s ``columns`` (``Date`` among them) under
    ``<root>/<dataset>/snapshot=<dd_MMM_yyyy>/``, one file set per day.

    Dynamic partition overwrite replaces only the days present in ``df``, so a
    same-day rerun replaces that day for the whole batch and leaves other days.
    ``days`` (``yyyy-MM-dd``) are the days that the run covers: one of them without
    rows gets a snapshot that holds only the header.
    Rows are rebalanced by day before the write: AQE packs small days into
    few files and splits a large day over several tasks, so no day is
    funnelled through a single task however large it is.
    """
    out = df.select(*columns).withColumn(SNAPSHOT, snapshot_name("Date"))
    (
        out.hint("rebalance", SNAPSHOT)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**CSV_OPTIONS)
        .partitionBy(SNAPSHOT)
        .csv(f"{root.rstrip('/')}/{dataset}")
    )
    if days:
        filled = {row.Date for row in df.select("Date").distinct().collect()}  # one row a day
        write_headers(df.sparkSession, f"{root.rstrip('/')}/{dataset}", columns, sorted(set(days) - filled))


def write_headers(spark: SparkSession, path: str, columns, days: list[str]) -> None:
    """Snapshots of ``days`` that hold only the header, written by one job however
    many they are."""
    if not days:
        return
    # A file without a header of its own, whose only row is the column names.
    rows = [(*columns, f"{dt.date.fromisoformat(day):%d_%b_%Y}") for day in days]
    schema = T.StructType([T.StructField(c, T.StringType()) for c in (*columns, SNAPSHOT)])
    names = spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    names.options(**CSV_OPTIONS | {"header": "false"}).partitionBy(SNAPSHOT).csv(path)


def read_csv_snapshots(spark: SparkSession, root: str, dataset: str, columns) -> DataFrame:
    """Every row that :func:`write_csv_snapshot` has written of ``dataset``, as text;
    cells that hold nothing are null."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    reader = spark.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", True).option("recursiveFileLookup", True)
    return reader.csv(f"{root.rstrip('/')}/{dataset}")


def snapshot_summary(df: DataFrame, dataset: str) -> DataFrame:
    """``(dataset, Date, snapshot, rows)``: rows per day of one dataset."""
    return (
        df.groupBy("Date")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(dataset).alias("dataset"), "Date", snapshot_name("Date").alias(SNAPSHOT), "rows")
    )
