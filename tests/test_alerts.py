import random
from ipaddress import ip_network

import pytest
from pages import DAY, pages_frame, routing_page

from pagetables.streaming.alerts import origin_alerts_stream, read_alerts
from pagetables.streaming.loads import drain

MALFORMED = "10.0.0.0/33"


def plain_alerts(family, captures):
    """Alerts of (page, network, prefixes) in page order, page by page."""
    earlier, found = {}, set()
    for page, url, prefixes in captures:
        now = {ip_network(p, strict=False) for p in prefixes if p != MALFORMED}
        own = earlier.get(url, set())
        for net in now:
            others = {u: [n for n in nets if net.subnet_of(n)] for u, nets in earlier.items() if u != url}
            covers = [n for nets in others.values() for n in nets]
            if own and covers and not any(net.subnet_of(n) for n in own):
                found.add((url, family, str(net), page, sum(map(bool, others.values())), str(max(covers, key=lambda n: n.prefixlen))))
        earlier.setdefault(url, set()).update(now)
    return found


@pytest.mark.parametrize("batches", [1, 4])
def test_alerts_equal_a_page_by_page_search_however_batches_are_cut(spark, scratch, batches):
    # Made-up reports of five networks, some delivered twice, with malformed prefixes.
    rng, captures, captures6 = random.Random(3), [], []
    for page in range(60):
        url = f"net{rng.randrange(5)}"
        prefixes = [f"10.{rng.randrange(4)}.{rng.randrange(0, 256, 64)}.0/{rng.choice([8, 14, 16, 17, 18, 24, 24, 24])}" for _ in range(rng.randrange(4))]
        captures.append((page, url, [*prefixes, MALFORMED]))
        captures6.append((page, url, [f"2001:db8:{rng.randrange(4)}:{rng.randrange(3)}::/{rng.choice([32, 47, 48, 64, 64])}" for _ in range(rng.randrange(3))]))
    size = len(captures) // batches
    for start in range(0, len(captures), size):
        part = [*range(start, start + size), *range(max(start - 3, 0), start + 2)]
        rows = [(*captures[i][:2], DAY, routing_page(prefixes=captures[i][2], prefixes6=captures6[i][2])) for i in part]
        pages_frame(spark, rows).coalesce(1).write.mode("append").parquet(f"{scratch}/source")
        drain(origin_alerts_stream(spark, f"{scratch}/source", f"{scratch}/listings", f"{scratch}/alerts", f"{scratch}/checkpoint"))
    found = [tuple(row) for row in read_alerts(spark, f"{scratch}/alerts").drop("fetched_at").collect()]
    wanted = plain_alerts("v4", captures), plain_alerts("v6", captures6)
    assert all(wanted) and len(found) == len(set(found)) and set(found) == wanted[0] | wanted[1]
