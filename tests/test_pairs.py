import datetime as dt
import random

from pagetables.streaming.loads import drain
from pagetables.streaming.pairs import close_captures, site_pairs_stream

START = dt.datetime(2024, 1, 1)
SCHEMA = "page_id bigint, source_url string, fetched_at timestamp, html string"


def test_pairs_match_a_plain_search_across_restarts(spark, scratch):
    # Made-up captures of three networks and an unknown one, some delivered twice.
    rng, folders = random.Random(1), {site: f"{scratch}/{site}" for site in ("reg", "rou")}
    networks = spark.createDataFrame([(i, f"reg{i}", f"rou{i}") for i in range(3)], "net_id bigint, registry_url string, routing_url string")
    rows = {}
    for site in folders:
        hours = sorted(rng.randrange(900) for _ in range(60))
        rows[site] = [(i, f"{site}{rng.randrange(4)}", START + dt.timedelta(hours=h - rng.choice([0, 0, 70])), None) for i, h in enumerate(hours)]

    def run():
        drain(site_pairs_stream(spark, folders["reg"], folders["rou"], networks, f"{scratch}/pairs", f"{scratch}/checkpoint"))

    for part in range(3):
        for site, folder in folders.items():
            own = rows[site][20 * part : 20 * part + 20]
            spark.createDataFrame(own + own[:5], SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        run()
    close_captures(spark, *folders.values())
    run()
    wanted = set()
    for page, url, at, _ in rows["reg"]:
        if url != "reg3":
            near = [(p, t) for p, u, t, _ in rows["rou"] if u[3:] == url[3:] and abs(t - at) <= dt.timedelta(days=1)]
            wanted |= {(int(url[3:]), page, at, *partner) for partner in near or [(None, None)]}
    found = [tuple(r) for r in spark.read.parquet(f"{scratch}/pairs").collect()]
    assert len(found) == len(wanted) and set(found) == wanted
