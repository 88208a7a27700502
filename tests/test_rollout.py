import random

from pagetables.plans.rollout import exchange_rollout_plan, greedy_cover


def cover(presence):
    members = {}
    for asn, url in presence:
        members.setdefault(url, set()).add(asn)
    reached, steps = set(), []
    while True:
        url = min(members, key=lambda u: (-len(members[u] - reached), u))
        added = len(members[url] - reached)
        if not added:
            return steps
        reached |= members[url]
        steps.append((len(steps) + 1, url, len(members[url]), added, len(reached)))


def test_many_steps_a_round_equal_one_at_a_time(spark):
    rng = random.Random(5)
    presence = {(asn, f"/ix/{min(int(rng.expovariate(0.08)), 60)}") for asn in range(400) for _ in range(rng.randint(1, 4))}
    found = greedy_cover(spark.createDataFrame(sorted(presence), "asn bigint, Url string"))
    assert sorted(map(tuple, found.collect())) == cover(presence)


def test_no_presence_gives_no_steps(spark):
    assert greedy_cover(spark.createDataFrame([], "asn bigint, Url string")).count() == 0


def test_plan_of_captured_exchange_lists(spark, data_dir):
    steps = exchange_rollout_plan(spark, f"{data_dir}/sf0.001").orderBy("step").collect()
    assert [row.step for row in steps] == list(range(1, len(steps) + 1))
    assert all(a.added >= b.added for a, b in zip(steps, steps[1:]))
    assert all(row.name and row.members >= row.added for row in steps)
