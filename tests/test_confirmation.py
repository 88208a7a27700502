import datetime as dt
import random

from pagetables.plans.confirmation import as_of

START = dt.datetime(2024, 1, 1)


def test_as_of_matches_a_plain_search(spark):
    rng = random.Random(1)

    def rows(count):
        # Few distinct times, so that some are equal and some fall on midnight.
        return [(rng.choice([1, 1, 1, 2, 3]), START + dt.timedelta(hours=6 * rng.randrange(60)), i) for i in range(count)]

    events, states = [*rows(80), (9, START, 900)], [*rows(25), (8, START, 800)]
    schema = "net bigint, at timestamp, id bigint"
    found = {r.id: r.state and tuple(r.state) for r in as_of(spark.createDataFrame(events, schema), spark.createDataFrame(states, schema), "net").collect()}
    assert found == {i: max(((t, j) for m, t, j in states if m == net and t <= at), default=None) for net, at, i in events}
