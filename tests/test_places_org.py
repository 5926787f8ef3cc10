"""Near repeats, district trends and sums over reporting lines, against SQL and brute force on rows made up for the tests."""

import datetime as dt
import random

import pytest

from tests.support import assert_matches_sql
from tidewater.plans import crime, org, places

CASES = [(places.run_near_repeats, places.NEAR_REPEATS_SQL), (crime.run_district_trend, crime.DISTRICT_TREND_SQL),
         (org.run_org_rollup, org.ORG_ROLLUP_SQL)]
START = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("run, sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, run, sql):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(run(spark, data_dir), data_dir, sql)


def counted(spark, rows):
    frame = spark.createDataFrame([(str(i), START + dt.timedelta(seconds=s), x, y) for i, (s, x, y) in enumerate(rows)],
                                  "id string, moment timestamp, x int, y int")
    return [r.near_before for r in sorted(places.near_repeats(frame).collect(), key=lambda r: int(r.id))]


def test_limits_are_inclusive(spark):
    month = 30 * 86_400
    # 1584 and 2112 feet make a right angle of 2640; the fourth is a second too old, the fifth a foot too far.
    rows = [(month, 0, 0), (0, 1584, 2112), (month, 0, -2640), (-1, 0, 0), (month, -2641, 0), (month, 0, 0)]
    assert counted(spark, rows) == [3, 1, 2, 0, 0, 3]


def test_a_crowded_cell_equals_brute_force(spark):
    numbers = random.Random(1)
    rows = [(numbers.randrange(0, 100 * 86_400, 3_600), numbers.choice([5, 700, 2000, 2644, -3]), numbers.choice([0, 900, 2639])) for _ in range(600)]
    rows += [(numbers.randrange(100 * 86_400), numbers.randrange(-9000, 9000), numbers.randrange(-9000, 9000)) for _ in range(300)]
    wanted = [sum(i != j and 0 <= a[0] - b[0] <= 30 * 86_400 and (a[1] - b[1]) ** 2 + (a[2] - b[2]) ** 2 <= 2640 ** 2
                  for j, b in enumerate(rows)) for i, a in enumerate(rows)]
    assert counted(spark, rows) == wanted


def test_a_year_without_crimes_has_no_change_after_it(spark):
    crimes = [(2018, "001")] * 3 + [(2019, "001")] * 5 + [(2021, "001")] + [(2021, "")] + [(None, "001"), (2018, None)]
    frame = spark.createDataFrame([(*c, i == 0) for i, c in enumerate(crimes)], "yr int, district string, arrest boolean")
    got = sorted(map(tuple, crime.district_trend(frame).collect()))
    assert got == [(2018, "001", 3, None, 1, 1 / 3), (2019, "001", 5, 2, 1, 0.0), (2021, "", 1, None, 1, 0.0), (2021, "001", 1, None, 1, 0.0)]


def rollup_by_hand(people):
    managers, out = {e: m for e, m, _ in people}, []
    below = {e: set() for e in managers}
    for e in managers:
        boss, seen = managers[e], set()
        while boss in managers and boss not in seen:
            seen.add(boss)
            below[boss].add(e)
            boss = managers[boss]
    for e, team in below.items():
        team.discard(e)
        pay = [s for x, _, s in people if x in team and s is not None]
        if team:
            out.append((e, sum(m == e and x != e for x, m, _ in people), len(team), sum(pay) if pay else None))
    return sorted(out)


def test_rollup_with_cycles(spark):
    # 1 -> 2 -> 3 -> 1 with 4 and 5 below; 6 is their own manager and has 7; 8 stands alone; 9's manager is missing; 10 has an unpaid report.
    people = [(1, 2, 10), (2, 3, 20), (3, 1, None), (4, 1, 5), (5, 4, 7), (6, 6, 1), (7, 6, 2), (8, None, 3), (9, 99, 4), (10, 9, 5), (11, 10, None)]
    frame = spark.createDataFrame(people, "empno bigint, mgr bigint, sal bigint")
    got = sorted(map(tuple, org.org_rollup(frame).collect()))
    assert got == rollup_by_hand(people)
    assert got[0] == (1, 2, 4, 32) and (6, 1, 1, 2) in got and (10, 1, 1, None) in got


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_rollup_of_random_lines(spark, seed):
    numbers = random.Random(seed)
    n = 120
    near = [numbers.choice([None, numbers.randrange(n), max(0, i - 1), numbers.randrange(max(1, i))]) for i in range(n)]
    people = [(i, near[i], numbers.choice([None, 1, 5])) for i in range(n)]
    frame = spark.createDataFrame(people, "empno bigint, mgr bigint, sal bigint")
    assert sorted(map(tuple, org.org_rollup(frame).collect())) == rollup_by_hand(people)


def test_reports_only_meet_those_of_about_their_time(spark):
    frame = spark.createDataFrame([("1", START, 0, 0)], "id string, moment timestamp, x int, y int")
    plan = places.near_repeats(frame)._jdf.queryExecution().optimizedPlan().toString()
    assert any("Join" in line and "cell_x" in line and "stretch" in line for line in plan.splitlines())
