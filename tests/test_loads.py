"""Insert-if-absent semantics: the load scenarios, audits and sinks."""

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from pagetables.functions.columns import row_key
from pagetables.operators import dedup
from pagetables.sinks import history
from pagetables.sinks.history import append_new, read_history
from pagetables.sinks.snapshots import read_csv_snapshots, write_csv_snapshot

SCHEMA = "page_id long, source_url string, fetched_at timestamp, row_pos int, Date string, Exchange string, Speed string"
T0 = dt.datetime(2024, 1, 1, 10)


def batch(spark, n, url="https://r.example.net/net/1", day="2024-01-01", speed="10G", start=0):
    rows = [(1, url, T0, i, day, f"IX {start + i}", speed) for i in range(n)]
    df = spark.createDataFrame(rows, SCHEMA)
    return df.withColumn("row_key", row_key("Date", "Exchange"))


def counts(audit):
    got = {r.status: r["count"] for r in audit.groupBy("status").count().collect()}
    return got.get("inserted", 0), got.get("duplicate", 0)


def test_scenarios(spark, scratch):
    path = os.path.join(scratch, "hist")
    cols = ("Exchange", "Speed")
    assert counts(append_new(batch(spark, 5), path, cols)) == (5, 0)
    assert counts(append_new(batch(spark, 5), path, cols)) == (0, 5)
    assert counts(append_new(batch(spark, 5, day="2024-01-02"), path, cols)) == (5, 0)
    assert counts(append_new(batch(spark, 5, url="https://r.example.net/net/2"), path, cols)) == (5, 0)
    stored = read_history(spark, path, cols)
    assert stored.count() == 15
    assert stored.columns == ["Date", "Exchange", "Speed", "row_key", "source_url"]


def test_interrupted_run_completes(spark, scratch):
    path = os.path.join(scratch, "hist")
    append_new(batch(spark, 3), path, ("Exchange", "Speed"))
    assert counts(append_new(batch(spark, 7), path, ("Exchange", "Speed"))) == (4, 3)


def test_first_row_of_a_key_wins(spark):
    rows = batch(spark, 1).unionByName(batch(spark, 1, speed="400G").withColumn("row_pos", F.lit(1)))
    audit = dedup.load_audit(rows, spark.createDataFrame([], "source_url string, row_key string"))
    got = {(r.row_pos, r.Speed): r.status for r in audit.collect()}
    assert got == {(0, "10G"): "inserted", (1, "400G"): "duplicate"}
    first = dedup.first_per_key(rows).collect()
    assert [(r.row_pos, r.Speed) for r in first] == [(0, "10G")]


def test_audit_laws(spark):
    rows = batch(spark, 6).unionByName(batch(spark, 6).withColumn("row_pos", F.col("row_pos") + 10))
    stored = batch(spark, 2).select("source_url", "row_key")
    stored = stored.unionByName(stored)
    audit = dedup.load_audit(rows, stored)
    inserted, duplicate = counts(audit)
    assert inserted + duplicate == rows.count()
    expected = dedup.new_rows(dedup.first_per_key(rows), stored)
    assert inserted == expected.count() == 4
    assert dedup.new_rows(rows, stored).count() == 8


def test_audit_does_not_depend_on_partitioning(spark):
    rows = batch(spark, 40).unionByName(batch(spark, 40, speed="1G").withColumn("row_pos", F.col("row_pos") + 100))
    stored = batch(spark, 5).select("source_url", "row_key")
    a = {tuple(r) for r in dedup.load_audit(rows.repartition(1), stored).select("row_pos", "status").collect()}
    b = {tuple(r) for r in dedup.load_audit(rows.repartition(7), stored).select("row_pos", "status").collect()}
    assert a == b


def test_csv_snapshot_keeps_text_and_replaces_one_day(spark, scratch):
    # Made-up cells with padding, quotes and commas.
    rows = spark.createDataFrame(
        [("2018-07-16", '  North "A", B  ', None), ("2018-07-17", "x", "")], "Date string, Facility string, City string"
    )
    write_csv_snapshot(rows, scratch, "facilities", ["Facility", "City", "Date"])
    day = glob.glob(os.path.join(scratch, "facilities", "snapshot=16_Jul_2018", "*.csv"))
    text = "".join(open(p, encoding="utf-8").read() for p in day)
    assert text == 'Facility,City,Date\n"  North ""A"", B  ",,2018-07-16\n'
    write_csv_snapshot(rows.filter("Date = '2018-07-17'"), scratch, "facilities", ["Facility", "City", "Date"])
    assert os.path.isdir(os.path.join(scratch, "facilities", "snapshot=16_Jul_2018"))


def test_jdbc_load_reads_stored_keys_and_appends_only_new_rows(spark, monkeypatch):
    from pyspark.sql.readwriter import DataFrameReader, DataFrameWriter

    from pagetables.sinks import history

    stored_rows = batch(spark, 2).select(F.col("Date"), "Exchange", "Speed", "row_key", "source_url")
    written = {}

    def fake_read(self, url, table, properties=None, **kw):
        return stored_rows

    def fake_write(self, url, table, mode=None, properties=None):
        written["table"] = table
        written["rows"] = self._df.collect()
        written["columns"] = self._df.columns

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_read)
    monkeypatch.setattr(DataFrameWriter, "jdbc", fake_write)
    audit = history.jdbc_append_new(batch(spark, 5), "jdbc:example://db", "registry_exchanges", ("Exchange", "Speed"))
    assert counts(audit) == (3, 2)
    assert written["table"] == "registry_exchanges"
    assert written["columns"] == ["Date", "Exchange", "Speed", "row_key", "source_url"]
    assert sorted(r.Exchange for r in written["rows"]) == ["IX 2", "IX 3", "IX 4"]


def test_validity_merge_extends_closes_and_is_idempotent(spark):
    from pagetables.plans.changes import SPAN_COLUMNS, merge_validity

    schema = "source_url string, Url string, ipaddr4 string, ipaddr6 string, valid_from string, valid_to string, current boolean, speed string"
    port = ("n1", "u", "a", "b")
    # Earlier state: open span to 01-03. Recomputed over 01-03..01-06: listed
    # 01-03..01-04, gone on 01-05, back 01-06.
    state = spark.createDataFrame([(*port, "2024-01-01", "2024-01-03", True, "10G")], schema)
    new = spark.createDataFrame(
        [(*port, "2024-01-03", "2024-01-04", False, "100G"), (*port, "2024-01-06", "2024-01-06", True, "100G")], schema
    )
    merged = merge_validity(state, new)
    got = sorted(tuple(r) for r in merged.collect())
    assert got == [
        (*port, "2024-01-01", "2024-01-04", False, "100G"),
        (*port, "2024-01-06", "2024-01-06", True, "100G"),
    ]
    again = sorted(tuple(r) for r in merge_validity(merged, new).select(*SPAN_COLUMNS).collect())
    assert again == got


def test_a_load_reads_only_the_stored_days_it_touches(spark, scratch, monkeypatch):
    path, cols = f"{scratch}/history", ("Exchange", "Speed")
    for day in ("2024-01-01", "2024-01-02", "2024-01-03"):
        append_new(batch(spark, 3, day=day), path, cols)
    seen = []
    audited = history.audited_batch
    monkeypatch.setattr(history, "audited_batch", lambda rows, stored, *a, **k: (seen.append(stored), audited(rows, stored, *a, **k))[1])
    assert counts(append_new(batch(spark, 4, day="2024-01-02"), path, cols)) == (1, 3)
    assert len(seen[0].inputFiles()) >= 1
    plan = seen[0]._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(Date" in plan and "2024-01-02" in plan
    assert seen[0].count() == 3


def test_days_without_rows_get_a_header_in_one_write(spark, scratch):
    rows = spark.createDataFrame([("a", "x", "2018-07-16")], "Facility string, City string, Date string")
    days = ["2018-07-15", "2018-07-16", "2018-07-17"]
    write_csv_snapshot(rows, scratch, "facilities", ["Facility", "City", "Date"], days)
    lines = {r.day: r.value for r in spark.read.text(f"{scratch}/facilities/snapshot=15_Jul_2018").selectExpr("value", "'15' day").collect()}
    assert lines == {"15": "Facility,City,Date"}
    assert [tuple(r) for r in read_csv_snapshots(spark, scratch, "facilities", ["Facility", "City", "Date"]).collect()] == [("a", "x", "2018-07-16")]
    write_csv_snapshot(rows.limit(0), scratch, "facilities", ["Facility", "City", "Date"], days)
    assert read_csv_snapshots(spark, scratch, "facilities", ["Facility", "City", "Date"]).collect() == []
