"""Insert-only history tables: Parquet partitioned by ``Date``, or JDBC.

Both loads are insert-if-absent on ``(source_url, row_key)``: the batch is
audited against the stored keys first, the audit is fixed (checkpointed to the
shared checkpoint folder) and only then are the inserted rows appended, so an
audit can never see its own rows. One writer per table at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagetables.functions.columns import stringify
from pagetables.operators.dedup import DEFAULT_KEYS, DEFAULT_ORDER, INSERTED, load_audit


def history_columns(data_columns) -> list[str]:
    """Stored column order: Date, the data columns, row_key, source_url."""
    return ["Date", *data_columns, "row_key", "source_url"]


def history_schema(data_columns) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType()) for c in history_columns(data_columns)])


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def latest_version(spark: SparkSession, root: str) -> int | None:
    """The highest N of the completely written tables ``<root>/version=N``."""
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/version=*/_SUCCESS")
    found = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(done)
    return max((int(f.getPath().getParent().getName().partition("=")[2]) for f in found or ()), default=None)


def read_history(spark: SparkSession, path: str, data_columns) -> DataFrame:
    """A history table with its text schema; a table not written yet is empty."""
    schema = history_schema(data_columns)
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*history_columns(data_columns))


def append_by_day(rows: DataFrame, path: str) -> None:
    """Append rows to a table partitioned by ``Date``, rebalanced by day: few files per
    day however many tasks hold its rows, and large days split by AQE."""
    rows.hint("rebalance", "Date").write.mode("append").partitionBy("Date").parquet(path)


def batch_days(rows: DataFrame) -> list[str]:
    """The days of a batch as the history stores them."""
    return [row.day for row in rows.select(stringify("Date").alias("day")).distinct().collect()]  # one row a day


def keys_of_days(stored: DataFrame, days: list[str]) -> DataFrame:
    """The stored keys of some days; other partitions are not read."""
    return stored.filter(F.col("Date").isin(days)).select(*DEFAULT_KEYS)


def audited_batch(rows: DataFrame, stored: DataFrame, keys=DEFAULT_KEYS, order=DEFAULT_ORDER) -> DataFrame:
    """The batch with its load ``status``, fixed by a reliable checkpoint so the
    later append cannot change it."""
    return load_audit(rows, stored, keys, order).checkpoint(eager=True)


def append_new(
    rows: DataFrame, path: str, data_columns, stored: DataFrame | None = None, order=DEFAULT_ORDER
) -> DataFrame:
    """Append the rows of ``rows`` whose ``(source_url, row_key)`` is neither in
    the table at ``path`` nor in ``stored``; return the per-row audit.

    Of new rows that share a key, the first by ``order`` is stored, as text with missing written ``None``. A rerun over the
    same batch inserts nothing. A key holds its day, so only the stored days that the
    batch touches are read: a daily load does not slow down as the table grows.
    """
    spark = rows.sparkSession
    existing = keys_of_days(read_history(spark, path, data_columns), batch_days(rows))
    if stored is not None:
        existing = existing.unionByName(stored.select(*DEFAULT_KEYS))
    audited = audited_batch(rows, existing, order=order)
    inserted = audited.filter(F.col("status") == INSERTED).select(
        *[stringify(c).alias(c) for c in history_columns(data_columns)]
    )
    append_by_day(inserted, path)
    return audited


# -- relational target ----------------------------------------------------------
HEX_DIGITS = "0123456789abcdef"


def _key_slices() -> list[str]:
    """Disjoint predicates covering every stored row: one per leading hex
    digit (either case), and one for anything else, nulls included."""
    lead = "LOWER(SUBSTR(row_key, 1, 1))"
    digits = ", ".join(f"'{d}'" for d in HEX_DIGITS)
    return [f"{lead} = '{d}'" for d in HEX_DIGITS] + [f"(row_key IS NULL OR {lead} NOT IN ({digits}))"]

def _jdbc_table_exists(spark: SparkSession, url: str, table: str, properties: dict) -> bool:
    try:
        spark.read.jdbc(url, f"(SELECT * FROM {table} WHERE 1 = 0) probe", properties=properties).schema
        return True
    except Exception as exc:
        if "does not exist" in str(exc) or "not found" in str(exc).lower():
            return False
        raise


def jdbc_append_new(
    rows: DataFrame,
    url: str,
    table: str,
    data_columns,
    properties: dict | None = None,
    stored: DataFrame | None = None,
    batchsize: int = 1000,
    num_partitions: int = 8,
) -> DataFrame:
    """The same load into a relational table ``Date, data..., row_key,
    source_url`` of text values (missing as ``None``).

    Existing keys are read with ``spark.read.jdbc`` as parallel queries, one
    per leading hex digit of the MD5 ``row_key`` plus one for anything else; inserts are batched
    (``batchsize`` rows per statement batch, ``num_partitions`` connections).
    The target should hold a unique index on ``(source_url, row_key)``: with it
    a task retried after its commit fails loudly instead of storing a row
    twice. Only a key match is reported ``duplicate``; any other insert error
    fails the job.
    """
    spark = rows.sparkSession
    props = dict(properties or {})
    existing = None
    if _jdbc_table_exists(spark, url, table, props):
        existing = spark.read.jdbc(
            url,
            f"(SELECT source_url, row_key FROM {table}) stored_keys",
            predicates=_key_slices(),
            properties=props,
        ).select(*DEFAULT_KEYS)
    if stored is not None:
        stored_keys = stored.select(*DEFAULT_KEYS)
        existing = stored_keys if existing is None else existing.unionByName(stored_keys)
    if existing is None:
        existing = spark.createDataFrame([], "source_url string, row_key string")
    audited = audited_batch(rows, existing)
    inserted = audited.filter(F.col("status") == INSERTED).select(
        *[stringify(c).alias(c) for c in history_columns(data_columns)]
    )
    (
        inserted.coalesce(num_partitions)
        .write.mode("append")
        .option("batchsize", str(batchsize))
        .option("isolationLevel", "READ_COMMITTED")
        .jdbc(url, table, properties=props)
    )
    return audited
