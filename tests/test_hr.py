import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidewater.plans import hr
from tests.support import assert_matches_sql

CASES = [
    (hr.run_salary_by_dept, hr.SALARY_BY_DEPT_SQL),
    (hr.run_headcount_avg, hr.HEADCOUNT_AVG_SQL),
    (hr.run_first_hired, hr.FIRST_HIRED_SQL),
    (hr.run_salary_by_city, hr.SALARY_BY_CITY_SQL),
    (hr.run_paid_over_manager, hr.PAID_OVER_MANAGER_SQL),
    (hr.run_paid_over_average, hr.PAID_OVER_AVERAGE_SQL),
    (hr.run_name_prefix, hr.NAME_PREFIX_SQL),
    (hr.run_top_paid, hr.TOP_PAID_SQL),
    (hr.run_total_income, hr.TOTAL_INCOME_SQL),
    (hr.run_top_paid_per_dept, hr.TOP_PAID_PER_DEPT_SQL),
]


@pytest.mark.parametrize("run, sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_hr_matches_sql(spark, request, which, run, sql):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(run(spark, data_dir), data_dir, sql)


def _small_company(spark):
    # Made-up employees: a president, a manager with a wider pay than his boss,
    # a NULL salary, an unknown department and a tie on the earliest hire date.
    emp = spark.createDataFrame(
        [
            (1, "KING", "PRESIDENT", None, dt.date(1981, 11, 17), 5000, None, 10),
            (2, "JONES", "MANAGER", 1, dt.date(1981, 4, 2), 2975, None, 20),
            (3, "FORD", "ANALYST", 2, dt.date(1981, 12, 3), 3000, None, 20),
            (4, "SMITH", "CLERK", 3, dt.date(1980, 12, 17), 800, None, 20),
            (5, "JAMES", "CLERK", 2, dt.date(1980, 12, 17), None, None, 20),
            (6, "ORPHAN", "CLERK", 99, None, 100, 50, 990),
        ],
        "empno bigint, name string, job string, mgr bigint, hiredate date, sal bigint, comm bigint, deptno bigint",
    )
    dept = spark.createDataFrame(
        [(10, "ACCOUNTING", "NEW YORK"), (20, "RESEARCH", "DALLAS"), (40, "OPERATIONS", "BOSTON")],
        "dept_no bigint, dept_name string, loc string",
    )
    return emp, dept


def test_hand_derived_answers(spark):
    emp, dept = _small_company(spark)
    assert sorted(hr.salary_by_dept(emp, dept).collect()) == [(10, "ACCOUNTING", 5000), (20, "RESEARCH", 6775)]
    first = sorted(r.name for r in hr.first_hired(emp, dept).collect())
    assert first == ["JAMES", "KING", "SMITH"]
    assert [r.name for r in hr.paid_over_manager(emp).collect()] == ["FORD"]
    assert [tuple(r) for r in hr.top_paid(emp, 2).collect()] == [("KING", 5000), ("FORD", 3000)]
    heads = {r.deptno: (r.number, r.avg_salary) for r in hr.headcount_avg(emp, dept).collect()}
    assert heads[20][0] == 4 and heads[20][1] == pytest.approx((2975 + 3000 + 800) / 3)
    assert 40 not in heads
    over = sorted(r.name for r in hr.paid_over_average(emp).collect())
    assert over == ["FORD", "JONES", "KING"]


def test_scalar_mean_stays_in_plan(spark, sf001):
    plan = hr.run_paid_over_average(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Subquery" in plan
