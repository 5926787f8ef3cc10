"""Workforce reports over ``emp`` and ``dept``.

``emp`` is the large side; ``dept`` is a fixed reference table. Every
department report aggregates employees by ``deptno`` first (partial aggregation
in each task, one small shuffle) and joins the handful of resulting rows to
``dept`` afterwards, so employee rows never move across the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.ranking import extreme_rows, top_k, top_k_per_group
from tidewater.tables import read_table


def _per_dept(emp: DataFrame, dept: DataFrame, *aggs) -> DataFrame:
    per = emp.groupBy("deptno").agg(*aggs)
    return per.join(dept, per["deptno"] == dept["dept_no"], "inner")


def salary_by_dept(emp: DataFrame, dept: DataFrame) -> DataFrame:
    """Total salary per staffed department."""
    out = _per_dept(emp, dept, F.sum("sal").alias("total_salary"))
    return out.select("dept_no", "dept_name", "total_salary")


def headcount_avg(emp: DataFrame, dept: DataFrame) -> DataFrame:
    """Mean non-NULL salary and headcount (NULL salaries included) per department."""
    out = _per_dept(emp, dept, F.avg("sal").alias("avg_salary"), F.count(F.lit(1)).alias("number"))
    return out.select(F.col("dept_no").alias("deptno"), "dept_name", "avg_salary", "number")


def first_hired(emp: DataFrame, dept: DataFrame) -> DataFrame:
    """Employees hired on their department's earliest hire date, ties kept."""
    earliest = extreme_rows(emp.where(F.col("deptno").isNotNull()), ["deptno"], "hiredate")
    joined = earliest.join(dept, earliest["deptno"] == dept["dept_no"], "inner")
    return joined.select("deptno", "dept_name", "name", "hiredate")


def salary_by_city(emp: DataFrame, dept: DataFrame) -> DataFrame:
    """Total salary per department location, cities compared exactly as stored."""
    per = _per_dept(emp, dept, F.sum("sal").alias("s"), F.count(F.lit(1)).alias("n"))
    return per.groupBy("loc").agg(F.sum("s").alias("total_salary"))


def paid_over_manager(emp: DataFrame) -> DataFrame:
    """Employees paid strictly more than their direct manager.

    An equi-join on ``mgr = empno``; the manager side is one row per key, so a
    manager with a very wide span is a skewed key on the employee side only,
    which adaptive execution splits.
    """
    e = emp.select("name", "sal", "mgr").alias("e")
    m = emp.select(F.col("empno").alias("m_empno"), F.col("sal").alias("m_sal"))
    joined = e.join(m, (F.col("e.mgr") == F.col("m_empno")) & (F.col("e.sal") > F.col("m_sal")))
    return joined.select("e.name", "e.sal")


def paid_over_average(emp: DataFrame) -> DataFrame:
    """Employees paid strictly more than the company-wide mean salary.

    The mean is an uncorrelated scalar subquery: computed once by a global
    aggregate and compared in the filter, never collected by user code.
    """
    mean = emp.select(F.avg("sal")).scalar()
    return emp.where(F.col("sal") > mean).select("name", "sal")


def name_prefix(emp: DataFrame, dept: DataFrame, prefix: str = "J") -> DataFrame:
    """Employees whose stored name starts with ``prefix`` (case-sensitive), with department."""
    e = emp.where(F.col("name").startswith(prefix))
    joined = e.join(dept, e["deptno"] == dept["dept_no"], "inner")
    return joined.select("name", "dept_name")


def top_paid(emp: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` best-paid employees, ties by ``empno``."""
    paid = emp.where(F.col("sal").isNotNull())
    return top_k(paid, [F.col("sal").desc(), F.col("empno").asc()], k).select("name", "sal")


def top_paid_per_dept(emp: DataFrame, dept: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` best-paid employees of each department, ties kept (rank with gaps).

    The rank filter runs as a group limit before the shuffle, so each task
    forwards at most the top rows of each department it holds; a department
    with a third of all staff still sends only its leaders across the network.
    """
    paid = emp.where(F.col("sal").isNotNull() & F.col("deptno").isNotNull())
    ranked = top_k_per_group(paid, ["deptno"], [F.col("sal").desc()], k, ties=True)
    joined = ranked.join(dept, ranked["deptno"] == dept["dept_no"], "inner")
    return joined.select("deptno", "dept_name", "name", "sal", F.col("rk").cast("int").alias("rk"))


def total_income(emp: DataFrame) -> DataFrame:
    """Salary plus commission per employee, highest first; NULL if either is NULL."""
    out = emp.select("name", (F.col("sal") + F.col("comm")).alias("total_income"))
    return out.orderBy(F.col("total_income").desc_nulls_last())


def _load(spark: SparkSession, data_dir: str):
    return read_table(spark, data_dir, "emp"), read_table(spark, data_dir, "dept")


def run_salary_by_dept(spark: SparkSession, data_dir: str) -> DataFrame:
    return salary_by_dept(*_load(spark, data_dir))


def run_headcount_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    return headcount_avg(*_load(spark, data_dir))


def run_first_hired(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_hired(*_load(spark, data_dir))


def run_salary_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return salary_by_city(*_load(spark, data_dir))


def run_paid_over_manager(spark: SparkSession, data_dir: str) -> DataFrame:
    return paid_over_manager(read_table(spark, data_dir, "emp"))


def run_paid_over_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return paid_over_average(read_table(spark, data_dir, "emp"))


def run_name_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    return name_prefix(*_load(spark, data_dir))


def run_top_paid(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_paid(read_table(spark, data_dir, "emp"))


def run_top_paid_per_dept(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_paid_per_dept(*_load(spark, data_dir))


def run_total_income(spark: SparkSession, data_dir: str) -> DataFrame:
    return total_income(read_table(spark, data_dir, "emp"))


# Expected answers in plain SQL over views named after the tables.

SALARY_BY_DEPT_SQL = """
SELECT d.dept_no, d.dept_name, SUM(e.sal) AS total_salary
FROM emp e JOIN dept d ON e.deptno = d.dept_no
GROUP BY d.dept_no, d.dept_name
"""

HEADCOUNT_AVG_SQL = """
SELECT d.dept_no AS deptno, d.dept_name, AVG(e.sal) AS avg_salary, COUNT(*) AS number
FROM emp e JOIN dept d ON e.deptno = d.dept_no
GROUP BY d.dept_no, d.dept_name
"""

FIRST_HIRED_SQL = """
SELECT e.deptno, d.dept_name, e.name, e.hiredate
FROM emp e JOIN dept d ON e.deptno = d.dept_no
WHERE e.hiredate = (SELECT MIN(x.hiredate) FROM emp x WHERE x.deptno = e.deptno)
"""

SALARY_BY_CITY_SQL = """
SELECT d.loc, SUM(e.sal) AS total_salary
FROM emp e JOIN dept d ON e.deptno = d.dept_no
GROUP BY d.loc
"""

PAID_OVER_MANAGER_SQL = """
SELECT e.name, e.sal FROM emp e JOIN emp m ON e.mgr = m.empno WHERE e.sal > m.sal
"""

PAID_OVER_AVERAGE_SQL = """
SELECT name, sal FROM emp WHERE sal > (SELECT AVG(sal) FROM emp)
"""

NAME_PREFIX_SQL = """
SELECT e.name, d.dept_name FROM emp e JOIN dept d ON e.deptno = d.dept_no
WHERE starts_with(e.name, 'J')
"""

TOP_PAID_SQL = """
SELECT name, sal FROM emp WHERE sal IS NOT NULL ORDER BY sal DESC, empno ASC LIMIT 3
"""

TOTAL_INCOME_SQL = """
SELECT name, sal + comm AS total_income FROM emp ORDER BY total_income DESC NULLS LAST
"""

TOP_PAID_PER_DEPT_SQL = """
SELECT deptno, dept_name, name, sal, rk FROM (
  SELECT e.deptno, d.dept_name, e.name, e.sal,
         CAST(RANK() OVER (PARTITION BY e.deptno ORDER BY e.sal DESC) AS INT) AS rk
  FROM emp e JOIN dept d ON e.deptno = d.dept_no WHERE e.sal IS NOT NULL) WHERE rk <= 3
"""
