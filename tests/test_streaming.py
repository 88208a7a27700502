"""Stream loads: arrival in files, restarts and repeated deliveries."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from pages import REGISTRY_PAGE, ROUTING_PAGE
from pagetables.operators import dedup
from pagetables.plans import datasets as D
from pagetables.streaming import loads as S

SCHEMA = "page_id long, source_url string, fetched_at timestamp, html string"


def _pages(spark, ids, day=1):
    # Made-up captures of two networks.
    rows = [
        (i, f"https://registry.example.net/net/{i % 2}", dt.datetime(2024, 1, day, 10) + dt.timedelta(minutes=i), REGISTRY_PAGE)
        for i in ids
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_exchange_stream_survives_restarts_and_repeats(spark, scratch):
    source, target = os.path.join(scratch, "src"), os.path.join(scratch, "hist")
    ckpt, audit = os.path.join(scratch, "ckpt"), os.path.join(scratch, "audit")

    def run():
        S.drain(S.exchange_stream_load(spark, source, target, ckpt, audit))

    _pages(spark, [1, 2]).coalesce(1).write.mode("append").parquet(source)
    run()
    first = spark.read.parquet(target).count()
    run()
    assert spark.read.parquet(target).count() == first
    _pages(spark, [2, 3, 4], day=2).coalesce(1).write.mode("append").parquet(source)
    run()
    stored = spark.read.parquet(target)
    everything = _pages(spark, [1, 2]).unionByName(_pages(spark, [2, 3, 4], day=2)).dropDuplicates(["page_id"])
    expected = dedup.first_per_key(D.build_dataset(everything, "registry_exchanges"), order=("page_id", "row_pos"))
    assert stored.count() == stored.select("source_url", "row_key").distinct().count() == expected.count()
    assert {tuple(r) for r in stored.select("source_url", "row_key").collect()} == {
        tuple(r) for r in expected.select("source_url", "row_key").collect()
    }
    assert spark.read.parquet(audit).filter(F.col("status") == "inserted").count() == expected.count()


def test_capture_dedup_stream(spark, scratch):
    source, target, ckpt = (os.path.join(scratch, n) for n in ("src", "out", "ckpt"))
    _pages(spark, [1, 2, 2]).coalesce(1).write.mode("append").parquet(source)
    S.drain(S.dedup_capture_stream(spark, source, target, ckpt))
    _pages(spark, [2, 3]).coalesce(1).write.mode("append").parquet(source)
    S.drain(S.dedup_capture_stream(spark, source, target, ckpt))
    assert sorted(r.page_id for r in spark.read.parquet(target).collect()) == [1, 2, 3]


class Stopped(Exception):
    pass


def stop_after(step):
    """``step`` runs and then the job stops, as if its driver were lost."""

    def stopping(*args, **kwargs):
        step(*args, **kwargs)
        raise Stopped

    return stopping


def drained(query):
    with pytest.raises(Exception, match="Stopped"):
        S.drain(query)


def test_exchange_stream_stopped_after_its_audit(spark, scratch, monkeypatch):
    _pages(spark, [1, 2, 3]).write.parquet(f"{scratch}/src")

    def run(name):
        return S.exchange_stream_load(spark, f"{scratch}/src", *[f"{scratch}/{name}-{part}" for part in ("history", "checkpoint", "audit")])

    with monkeypatch.context() as patch:
        patch.setattr(S, "_as_text", stop_after(S._as_text))
        drained(run("stopped"))
    for name in ("stopped", "whole"):
        S.drain(run(name))
    for part in ("history", "audit"):
        one, other = [sorted(map(tuple, spark.read.parquet(f"{scratch}/{name}-{part}").collect())) for name in ("stopped", "whole")]
        assert one == other and len(one) > 0


def test_routing_stream_stopped_before_its_key_index(spark, scratch, monkeypatch):
    rows = [(i, f"https://routes.example.net/AS{i % 2}", dt.datetime(2024, 1, 1, 10, i), ROUTING_PAGE) for i in range(4)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/src")

    def run(name):
        return S.routing_stream_load(spark, f"{scratch}/src", *[f"{scratch}/{name}-{part}" for part in ("index", "history", "checkpoint")])

    with monkeypatch.context() as patch:
        patch.setattr(S, "per_dataset", stop_after(S.per_dataset))
        drained(run("stopped"))
    for name in ("stopped", "whole"):
        S.drain(run(name))
    for part in ("index", *[f"history/{ds}" for ds in ("routing_prefixes_v4", "routing_exchanges", "routing_prefix_count")]):
        one, other = [sorted(map(str, spark.read.parquet(f"{scratch}/{name}-{part}").collect())) for name in ("stopped", "whole")]
        assert one == other and len(one) > 0


def test_hourly_rates_count_repeated_deliveries_once(spark, scratch):
    pages = _pages(spark, [1, 2, 2, 70])
    pages.write.parquet(f"{scratch}/src")
    S.drain(S.capture_rate_stream(spark, {"registry": f"{scratch}/src"}, f"{scratch}/rates", f"{scratch}/checkpoint"))
    rates = {r.window_start.hour: (r.captures, r.html_chars) for r in S.read_capture_rate(spark, f"{scratch}/rates").collect()}
    assert rates == {10: (2, 2 * len(REGISTRY_PAGE)), 11: (1, len(REGISTRY_PAGE))}


def test_routing_stream_writes_one_small_file_a_day(spark, scratch):
    # Made-up captures of two days.
    rows = [(i, f"https://routes.example.net/AS{i}", dt.datetime(2024, 1, 1 + i % 2, 10), ROUTING_PAGE) for i in range(8)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/src")
    S.drain(S.routing_stream_load(spark, f"{scratch}/src", *[f"{scratch}/{part}" for part in ("index", "history", "checkpoint")]))
    for table in ("index", "history/routing_prefixes_v4"):
        files = spark.read.parquet(f"{scratch}/{table}").select(F.col("Date").cast("string"), F.input_file_name()).distinct()
        assert sorted(day for day, _ in files.collect()) == ["2024-01-01", "2024-01-02"]
