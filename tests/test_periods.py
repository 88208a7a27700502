import datetime as dt

from pagetables.plans.periods import add_to_summaries, count_periods, read_summaries

FIRST = dt.date(2024, 1, 30)


def test_periods_match_exact_counts_also_with_late_captures(spark, scratch):
    # Prefixes recur on later days; nothing was captured on the fourth.
    rows = [("v4", f"{FIRST + dt.timedelta(day)}", f"10.{i}.0.0/16") for day in (0, 1, 2, 4, 9) for i in range(100 * day, 100 * day + 300)]
    rows += [("v6", str(FIRST), "2001:db8::/32"), ("v6", str(FIRST), None), ("v6", "2024-03-01", None)]
    schema, store = "family string, Date string, Prefix string", f"{scratch}/summaries"
    assert count_periods(read_summaries(spark, store)).collect() == []
    early, late = rows[::2], rows[1::2]
    for part in (early, late, late):  # the last run repeats one that was stopped
        add_to_summaries(spark.createDataFrame(part, schema), store)
    assert read_summaries(spark, store).count() == 6
    found = {(r.family, r.days, r.Date): r.prefixes for r in count_periods(read_summaries(spark, store), (1, 7)).collect()}
    assert len(found) == 2 * (10 + 1)
    for (family, days, end), prefixes in found.items():
        last = dt.date.fromisoformat(end)
        inside = {str(last - dt.timedelta(i)) for i in range(days)}
        exact = len({p for f, day, p in rows if f == family and day in inside and p})
        assert abs(prefixes - exact) <= 0.05 * exact
