"""Sales analysis on rows made up for the tests, and against SQL over the given tables."""

import datetime as dt

import pytest

from tests.support import assert_matches_sql
from tidewater.plans import sales
from tidewater.session import work_database

CASES = [(sales.run_sales_mart, sales.SALES_MART_SQL), (sales.run_basket_pairs, sales.BASKET_PAIRS_SQL),
         (sales.run_cohort_retention, sales.COHORT_RETENTION_SQL), (sales.run_customer_scores, sales.CUSTOMER_SCORES_SQL)]
ITEMS = ("order_item_id bigint, order_item_order_id bigint, order_item_product_id bigint, order_item_quantity int, "
         "order_item_subtotal float, order_item_product_price float")
ORDERS = "order_id bigint, order_date bigint, order_customer_id bigint, order_status string"


@pytest.mark.parametrize("run, sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, run, sql):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(run(spark, data_dir), data_dir, sql, float_digits=10)


def ms(day: str) -> int:
    return int(dt.datetime.fromisoformat(day + "T00:00:00+00:00").timestamp() * 1000)


def test_sales_mart_twice(spark):
    """An order in two categories counts once for their department; a second run replaces the tables."""
    items = spark.createDataFrame([(1, 10, 1, 2, 5.0, 2.5), (1, 10, 1, 2, 5.0, 2.5), (2, 10, 2, None, 1.0, 1.0), (3, 11, 1, -1, -2.5, 2.5),
                                   (4, 12, 1, 1, 9.0, 9.0), (5, 99, 1, 1, 1.0, 1.0), (6, 13, 1, 1, 1.0, 1.0), (7, 10, 77, 1, 1.0, 1.0),
                                   (8, 10, 3, 1, 1.0, 1.0)], ITEMS)
    orders = spark.createDataFrame([(10, ms("2025-01-31"), 1, "COMPLETE"), (11, ms("2025-01-01"), 1, "canceled"),
                                    (12, ms("2025-01-01"), 1, "CANCELED"), (13, None, 1, "COMPLETE")], ORDERS)
    products = spark.createDataFrame([(1, 100), (2, 101), (3, 999)], "product_id bigint, product_category_id bigint")
    categories = spark.createDataFrame([(100, 7), (101, 7), (102, 7)], "category_id bigint, category_department_id bigint")
    db = work_database(spark, "mart")
    wanted = {("2025-01", 7, 100, 2, 1, "2.50"), ("2025-01", 7, 101, 1, None, "1.00"), ("2025-01", 7, None, 2, 1, "3.50"),
              ("2025-01", None, None, 2, 1, "3.50")}
    for _ in range(2):
        got = sales.sales_mart(spark, db, items, orders, products, categories).collect()
        assert {(*r[:5], str(r.revenue)) for r in got} == wanted and len(got) == 4
        rejected = {r.order_item_id: r.reason for r in spark.table(f"{db}.order_lines_rejected").collect()}
        assert rejected == {5: "unknown order", 6: "undated order", 7: "unknown product", 8: "unknown category"}
        assert spark.table(f"{db}.order_lines").count() == 4
    assert {r.tableName for r in spark.sql(f"SHOW TABLES IN {db}").collect()} == {"order_lines", "order_lines_rejected"}


def test_basket_pairs_by_hand(spark):
    """Repeated lines change nothing; order 4 holds every product."""
    lines = [(1, 1), (1, 2), (1, 2), (2, 1), (2, 2), (3, 1), *((4, p) for p in range(1, 41))]
    items = spark.createDataFrame([(i, o, p, 1, 1.0, 1.0) for i, (o, p) in enumerate(lines)], ITEMS)
    got = {(r.product_a, r.product_b): tuple(r)[2:] for r in sales.basket_pairs(items).collect()}
    assert len(got) == 40 * 39 // 2
    assert got[1, 2] == (3, 3 / 4, 1.0, 3 * 4 / (4 * 3)) and got[1, 3] == (1, 1 / 4, 1.0, 1.0) and got[39, 40] == (1, 1.0, 1.0, 4.0)


def test_cohorts_over_the_end_of_a_year(spark):
    orders = spark.createDataFrame([(1, ms("2025-12-31"), 1, "x"), (2, ms("2026-01-01"), 1, "x"), (3, ms("2026-03-05"), 1, "x"),
                                    (4, ms("2025-12-01"), 2, "x"), (5, ms("2026-01-09"), 3, "x"), (6, None, 4, "x"), (7, ms("2025-12-01"), None, "x")], ORDERS)
    got = sorted(map(tuple, sales.cohort_retention(orders).collect()))
    # Nobody ordered in February, so there is no row for two months later.
    assert got == [("2025-12", 0, 2, 1.0), ("2025-12", 1, 1, 0.5), ("2025-12", 3, 1, 0.5), ("2026-01", 0, 1, 1.0)]


def test_scores_of_equal_values_are_equal(spark):
    orders = spark.createDataFrame([(i, ms("2025-05-01") if i < 6 else ms("2026-01-01"), i, "COMPLETE") for i in range(10)], ORDERS)
    items = spark.createDataFrame([(i, i, 1, 1, float(i * 1000), 1.0) for i in range(10)], ITEMS)
    got = {r.customer_id: tuple(r)[4:] for r in sales.customer_scores(orders, items).collect()}
    assert got == {i: (1 if i < 6 else 4, 1, 1 + i // 2) for i in range(10)}
