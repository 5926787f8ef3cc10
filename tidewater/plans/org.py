"""The reporting hierarchy of ``emp``: chain tops, levels and pay by level."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.hierarchy import levels, sums_below
from tidewater.tables import read_table


def emp_levels(emp: DataFrame) -> DataFrame:
    """Each employee's chain top (``root_empno``) and distance to it (``depth``)."""
    lv = levels(emp, "empno", "mgr")
    return lv.select("empno", F.col("root").alias("root_empno"), "depth")


def level_max_salary(emp: DataFrame) -> DataFrame:
    """Highest salary per level, counting only chains that reach an employee with no manager."""
    lv = emp_levels(emp)
    tops = emp.where(F.col("mgr").isNull()).select(F.col("empno").alias("top"))
    under = lv.join(tops, lv["root_empno"] == tops["top"], "inner")
    pay = emp.select(F.col("empno").alias("e"), "sal")
    joined = under.join(pay, under["empno"] == pay["e"], "inner")
    return joined.groupBy("depth").agg(F.max("sal").alias("max_salary"))


def org_rollup(emp: DataFrame) -> DataFrame:
    """For everyone with somebody below them: direct reports, and the number and salaries of all below.

    The manager's own salary is left out; salaries are NULL if nobody below has one.
    People in a circle of reporting lines are all below each other, but nobody is below themselves.
    """
    people = emp.select("empno", "mgr", F.coalesce("sal", F.lit(0)).cast("bigint").alias("pay"), F.col("sal").isNotNull().cast("bigint").alias("paid"),
                        F.lit(1).cast("bigint").alias("people"))
    own = people.drop("mgr")
    below = sums_below(people, "empno", "mgr", ["people", "paid", "pay"]).select(
        F.col("id").alias("empno"), *(F.col(c).alias(f"all_{c}") for c in ("people", "paid", "pay")))
    team = own.join(below, "empno").select("empno", *((F.col(f"all_{c}") - F.col(c)).alias(c) for c in ("people", "paid", "pay"))).where("people > 0")
    direct = emp.where("mgr != empno").groupBy(F.col("mgr").alias("empno")).agg(F.count("*").alias("direct_reports"))
    return team.join(direct, "empno", "left").select("empno", F.coalesce("direct_reports", F.lit(0)).alias("direct_reports"), F.col("people").alias("team_size"),
                                                     F.when(F.col("paid") > 0, F.col("pay")).alias("team_salary"))


def run_org_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return org_rollup(read_table(spark, data_dir, "emp"))


def run_emp_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return emp_levels(read_table(spark, data_dir, "emp"))


def run_level_max_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    return level_max_salary(read_table(spark, data_dir, "emp"))


# Expected answers in plain SQL over views named after the tables.

_CHAINS = """
WITH RECURSIVE chain(empno, root_empno, depth) AS (
  SELECT e.empno, e.empno, 0 FROM emp e
  WHERE e.mgr IS NULL OR NOT EXISTS (SELECT 1 FROM emp m WHERE m.empno = e.mgr)
  UNION ALL
  SELECT e.empno, c.root_empno, c.depth + 1 FROM chain c JOIN emp e ON e.mgr = c.empno)
"""

EMP_LEVELS_SQL = _CHAINS + "SELECT empno, root_empno, CAST(depth AS INT) AS depth FROM chain"

LEVEL_MAX_SALARY_SQL = _CHAINS + """
SELECT CAST(c.depth AS INT) AS depth, MAX(e.sal) AS max_salary
FROM chain c JOIN emp e ON e.empno = c.empno JOIN emp r ON r.empno = c.root_empno
WHERE r.mgr IS NULL GROUP BY c.depth
"""

ORG_ROLLUP_SQL = """
WITH RECURSIVE above(empno, boss) AS (
  SELECT e.empno, m.empno FROM emp e JOIN emp m ON e.mgr = m.empno
  UNION
  SELECT a.empno, m.empno FROM above a JOIN emp e ON e.empno = a.boss JOIN emp m ON e.mgr = m.empno)
SELECT a.boss AS empno, COUNT(*) FILTER (e.mgr = a.boss) AS direct_reports, COUNT(*) AS team_size,
       CAST(SUM(e.sal) AS BIGINT) AS team_salary
FROM above a JOIN emp e ON e.empno = a.empno WHERE a.boss != a.empno GROUP BY a.boss
"""
