"""Level shifts against every possible cut of short series, and status walks against long simulations."""

from __future__ import annotations

import datetime as dt
import math
import random
from itertools import combinations

import numpy as np
import pytest

from tallyhawk import jobs
from tallyhawk.functions.windows import DAY_MS
from tallyhawk.plans.order_levels import level_cuts, order_level_shifts
from tallyhawk.plans.return_outcomes import end_chances
from tests.conftest import AS_OF


def every_cut(counts, span, cut_cost):
    """The best cut by trying all: least cost, then fewest cuts, then the earliest from the last cut back."""
    def cost(a, b):
        orders = sum(counts[a:b])
        return -2 * orders * math.log(orders / (b - a)) if orders else 0.0
    found = []
    for n in range(len(counts) // span):
        for cuts in combinations(range(span, len(counts) - span + 1), n):
            ends = [0, *cuts, len(counts)]
            if all(b - a >= span for a, b in zip(ends, ends[1:])):
                found.append((sum(map(cost, ends, ends[1:])) + cut_cost * n, n, cuts[::-1]))
    least = min(f[0] for f in found)
    return list(min(f[1:] for f in found if f[0] < least + 1e-6)[1][::-1])


def test_cuts_are_the_best_of_all():
    rng = np.random.default_rng(3)
    daily = np.concatenate([rng.poisson(rng.choice([0, 1, 5, 20], (60, 5)).repeat(4, axis=1)), np.zeros((1, 20), int), np.ones((1, 20), int)])
    found = [np.flatnonzero(row).tolist() for row in level_cuts(daily, span=3, cut_cost=4.0)]
    assert found == [every_cut(row.tolist(), 3, 4.0) for row in daily]
    assert any(len(cuts) > 1 for cuts in found) and not found[-1] and not found[-2]
    assert not level_cuts(np.ones((2, 5))).any()


def test_shifts_give_the_levels_on_both_sides(spark):
    start = AS_OF - 91 * DAY_MS
    levels = {1: [2] * 30 + [9] * 40 + [1] * 21, 2: [3] * 91, 3: [0] * 80 + [5] * 11}
    orders = [(1000 * (100 * m + day) + k, m, start + day * DAY_MS + k) for m, daily in levels.items()
              for day, n in enumerate(daily) for k in range(n)]
    odd = [(-1, None, start), (-2, 2, None), (-3, 2, AS_OF), (-4, 2, start - 1)]
    table = spark.createDataFrame(orders + orders[:50] + odd, "order_id bigint, merchant_id bigint, timestamp bigint")
    found = sorted(map(tuple, order_level_shifts(table, AS_OF).collect()))
    day = lambda n: dt.date(2025, 9, 1) + dt.timedelta(n)
    assert found == [(1, day(30), 2.0, 9.0), (1, day(70), 9.0, 1.0), (3, day(80), 0.0, 5.0)]
    assert order_level_shifts(table.limit(0), AS_OF).count() == 0


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_status_flow_chances(spark, request, which):
    rows = jobs.return_status_flow(spark, request.getfixturevalue(which)).collect()
    assert rows and len({(r.merchant_id, r.end_status) for r in rows}) == len(rows)
    total = {}
    for r in rows:
        assert r.ended > 0 and 0 <= r.chance <= 1 and r.end_status != 0
        total[r.merchant_id] = total.get(r.merchant_id, 0) + r.chance
    assert max(total.values()) <= 1 + 1e-9


def test_walks_end_as_often_as_simulated_ones():
    steps, ends = {(0, 1): 6, (0, 2): 3, (0, 0): 1, (1, 2): 2, (2, 1): 1, (0, 7): 2, (7, 7): 4}, {1: 5, 2: 4, 3: 1}
    rng, reached = random.Random(1), dict.fromkeys(ends, 0)
    for _ in range(40_000):
        at = 0
        while at != 7:          # no walk leaves status 7
            options = [(b, n, False) for (a, b), n in steps.items() if a == at] + [(at, ends.get(at, 0), True)]
            at, _, over = rng.choices(options, [n for _, n, _ in options])[0]
            if over:
                reached[at] += 1
                break
    found = end_chances(steps, ends)
    assert all(abs(found[s] - n / 40_000) < 0.01 for s, n in reached.items())
    assert end_chances({(0, 0): 3}, {1: 2}) == {1: 0.0}
