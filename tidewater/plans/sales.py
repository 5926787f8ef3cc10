"""Sales analysis: the sales mart, products bought together, cohorts of customers and their scores.

Order lines are reduced to one row per order and product, or per order, before
anything is joined or counted, so repeated lines and hot products vanish in the map-side sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators.ranking import share
from tidewater.plans.retail import CENTS, line_revenue, order_day
from tidewater.session import work_database
from tidewater.sources import files
from tidewater.tables import read_table

NOT_SOLD = ("CANCELED", "SUSPECTED_FRAUD")


def checked_lines(items: DataFrame, orders: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Every order line once, with its order, department and category, and in ``reason`` what is wrong with it.

    ``reason`` is NULL for a good line, else 'unknown order', 'undated order',
    'unknown product' or 'unknown category', the first that holds. Left joins keep the bad lines.
    """
    lines = items.dropDuplicates(["order_item_id"])
    o = orders.select("order_id", "order_date", "order_status")
    p = products.select("product_id", "product_category_id")
    c = categories.select("category_id", F.col("category_department_id").alias("department_id"))
    joined = (lines.join(o, lines["order_item_order_id"] == o["order_id"], "left")
              .join(p, F.col("order_item_product_id") == p["product_id"], "left")
              .join(c, F.col("product_category_id") == c["category_id"], "left"))
    reason = (F.when(F.col("order_id").isNull(), "unknown order").when(F.col("order_date").isNull(), "undated order")
              .when(F.col("product_id").isNull(), "unknown product").when(F.col("category_id").isNull(), "unknown category"))
    return joined.select(*items.columns, F.date_format(order_day(), "yyyy-MM").alias("order_month"), "order_status",
                         "department_id", "category_id", reason.alias("reason"))


def net_sales(lines: DataFrame) -> DataFrame:
    """Orders, units and revenue per month, department and category, per month and department, and per month.

    An order in two categories is one order of their department, so orders are
    counted again at each level, from one row per order and category.
    """
    sold = lines.where(~F.col("order_status").isin(*NOT_SOLD))
    per_order = sold.groupBy("order_month", "department_id", "category_id", "order_item_order_id").agg(
        F.sum("order_item_quantity").alias("units"), F.sum(line_revenue()).alias("revenue"))
    levels = [["order_month", "department_id", "category_id"], ["order_month", "department_id"], ["order_month"]]
    grouped = per_order.groupingSets([[F.col(c) for c in level] for level in levels], *levels[0])
    return grouped.agg(F.count_distinct("order_item_order_id").alias("orders"), F.sum("units").alias("units"),
                       F.sum("revenue").cast(CENTS).alias("revenue"))


def sales_mart(spark: SparkSession, db: str, items: DataFrame, orders: DataFrame, products: DataFrame,
               categories: DataFrame) -> DataFrame:
    """Load ``db``.order_lines and ``db``.order_lines_rejected, replacing both, and report net sales from the first."""
    checked = checked_lines(items, orders, products, categories)
    files.save_as_table(checked, f"{db}.order_lines_checked")
    checked = spark.table(f"{db}.order_lines_checked")
    files.save_as_table(checked.where("reason IS NULL").drop("reason"), f"{db}.order_lines")
    files.save_as_table(checked.where("reason IS NOT NULL").select(*items.columns, "reason"), f"{db}.order_lines_rejected")
    spark.sql(f"DROP TABLE {db}.order_lines_checked")
    return net_sales(spark.table(f"{db}.order_lines"))


def basket_pairs(items: DataFrame) -> DataFrame:
    """Pairs of products in the same order: how often, in what share of either's orders, and how much more than by chance.

    The join by order works on distinct products of an order, so its largest
    group is bounded by the catalogue, and adaptive execution splits large orders.
    """
    held = items.select(F.col("order_item_order_id").alias("order_id"), F.col("order_item_product_id").alias("product")).where(
        "product IS NOT NULL").distinct()
    a, b = held.withColumnRenamed("product", "product_a"), held.select(F.col("order_id").alias("same"), F.col("product").alias("product_b"))
    pairs = a.join(b, (a["order_id"] == b["same"]) & (F.col("product_a") < F.col("product_b"))).groupBy("product_a", "product_b").agg(
        F.count("*").alias("orders_together"))
    per_product = held.groupBy("product").agg(F.count("*").alias("n"))
    orders = items.agg(F.count_distinct("order_item_order_id").alias("orders"))
    n_a, n_b = (per_product.select(F.col("product").alias(f"product_{x}"), F.col("n").alias(f"n_{x}")) for x in "ab")
    told = pairs.join(n_a, "product_a").join(n_b, "product_b")
    together = F.col("orders_together")
    chance = F.col("n_a").cast("double") * F.col("n_b")
    return told.select("product_a", "product_b", "orders_together", share(together, F.col("n_a")).alias("confidence_ab"),
                       share(together, F.col("n_b")).alias("confidence_ba"), share(together * orders.scalar(), chance).alias("lift"))


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Of the customers whose first order was in a month, how many ordered again so many calendar months later."""
    day = order_day()
    month = (F.year(day) * 12 + F.month(day) - 1).alias("month")
    active = orders.where("order_date IS NOT NULL AND order_customer_id IS NOT NULL").select("order_customer_id", month).distinct()
    first = active.withColumn("cohort", F.min("month").over(Window.partitionBy("order_customer_id")))
    counts = first.groupBy("cohort", (F.col("month") - F.col("cohort")).alias("months_later")).agg(F.count("*").alias("customers"))
    # One row per cohort and month is left here; every cohort has all its customers in month 0.
    size = F.first("customers").over(Window.partitionBy("cohort").orderBy("months_later"))
    name = F.format_string("%04d-%02d", F.floor(F.col("cohort") / 12), F.col("cohort") % 12 + 1)
    return counts.select(name.alias("cohort_month"), F.col("months_later").cast("int").alias("months_later"), "customers",
                         share(F.col("customers"), size).alias("retention"))


def customer_scores(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Every buyer's last order day, number of orders and revenue, each with a score from 1 to 5 by its rank among all buyers.

    A score is 1 plus the fifths of buyers with a smaller value. These are counted
    from one row per different value, in ranges of it that are summed up first, so no task sees all buyers.
    """
    bought = orders.where("order_date IS NOT NULL AND order_customer_id IS NOT NULL").where(~F.col("order_status").isin(*NOT_SOLD))
    lines = items.dropDuplicates(["order_item_id"]).groupBy(F.col("order_item_order_id").alias("lines_of")).agg(F.sum(line_revenue()).alias("revenue"))
    buyers = bought.join(lines, bought["order_id"] == lines["lines_of"], "left").groupBy(F.col("order_customer_id").alias("customer_id")).agg(
        F.max(order_day()).alias("last_order"), F.count("*").alias("orders"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(CENTS).alias("revenue"))
    everyone = buyers.agg(F.count("*").alias("n"))
    for value, width, score in (("last_order", 30, "recency"), ("orders", 100, "frequency"), ("revenue", 100, "monetary")):
        number = F.unix_date(value) if value == "last_order" else F.col(value)
        counts = buyers.groupBy(F.col(value).alias("value"), F.floor(number / width).alias("range")).agg(F.count("*").alias("n"))
        below = counts.groupBy("range").agg(F.sum("n").alias("n")).select(
            F.col("range").alias("of_range"), F.coalesce(F.sum("n").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
        within = F.coalesce(F.sum("n").over(Window.partitionBy("range").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        lower = counts.select("value", "range", within.alias("within")).join(below, F.col("range") == F.col("of_range")).select(
            F.col("value").alias(f"of_{value}"), (F.col("within") + F.col("before")).alias("lower"))
        rank = (1 + F.floor(5 * F.col("lower") / everyone.scalar())).cast("int").alias(score)
        buyers = buyers.join(lower, buyers[value] == lower[f"of_{value}"]).select(*buyers.columns, rank)
    return buyers


def run_sales_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = (read_table(spark, data_dir, t) for t in ("shop_order_items", "shop_orders", "shop_products", "shop_categories"))
    return sales_mart(spark, work_database(spark, "sales"), *tables)


def run_basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return basket_pairs(read_table(spark, data_dir, "shop_order_items"))


def run_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_retention(read_table(spark, data_dir, "shop_orders"))


def run_customer_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_scores(read_table(spark, data_dir, "shop_orders"), read_table(spark, data_dir, "shop_order_items"))


# Expected answers in plain SQL over views named after the tables.

_LINES = "(SELECT DISTINCT ON (order_item_id) * FROM shop_order_items)"
_REVENUE = "CAST(order_item_subtotal AS DECIMAL(18,2))"

SALES_MART_SQL = f"""
WITH good AS (
  SELECT strftime(make_timestamp(order_date * 1000), '%Y-%m') AS order_month, category_department_id AS department_id,
         category_id, order_id, order_item_quantity AS q, {_REVENUE} AS r
  FROM {_LINES} JOIN shop_orders ON order_item_order_id = order_id
  JOIN shop_products ON order_item_product_id = product_id JOIN shop_categories ON product_category_id = category_id
  WHERE order_date IS NOT NULL AND order_status NOT IN ('CANCELED', 'SUSPECTED_FRAUD'))
SELECT order_month, department_id, category_id, COUNT(DISTINCT order_id) AS orders, CAST(SUM(q) AS BIGINT) AS units,
       CAST(SUM(r) AS DECIMAL(18,2)) AS revenue
FROM good GROUP BY GROUPING SETS ((order_month, department_id, category_id), (order_month, department_id), (order_month))
"""

BASKET_PAIRS_SQL = """
WITH h AS (SELECT DISTINCT order_item_order_id AS o, order_item_product_id AS p FROM shop_order_items),
n AS (SELECT p, COUNT(*) AS n FROM h GROUP BY p)
SELECT a.p AS product_a, b.p AS product_b, COUNT(*) AS orders_together, COUNT(*) / MAX(na.n) AS confidence_ab,
       COUNT(*) / MAX(nb.n) AS confidence_ba,
       COUNT(*) * (SELECT COUNT(DISTINCT o) FROM h) / (CAST(MAX(na.n) AS DOUBLE) * MAX(nb.n)) AS lift
FROM h a JOIN h b ON a.o = b.o AND a.p < b.p JOIN n na ON na.p = a.p JOIN n nb ON nb.p = b.p GROUP BY a.p, b.p
"""

COHORT_RETENTION_SQL = """
WITH m AS (SELECT DISTINCT order_customer_id AS c, date_trunc('month', make_timestamp(order_date * 1000)) AS m
           FROM shop_orders WHERE order_date IS NOT NULL AND order_customer_id IS NOT NULL),
f AS (SELECT c, m, MIN(m) OVER (PARTITION BY c) AS cohort FROM m),
s AS (SELECT cohort, COUNT(DISTINCT c) AS size FROM f GROUP BY cohort)
SELECT strftime(f.cohort, '%Y-%m') AS cohort_month, CAST(date_diff('month', f.cohort, m) AS INT) AS months_later,
       COUNT(*) AS customers, COUNT(*) / MAX(size) AS retention
FROM f JOIN s ON s.cohort = f.cohort GROUP BY f.cohort, m
"""

CUSTOMER_SCORES_SQL = f"""
WITH l AS (SELECT order_item_order_id AS o, SUM({_REVENUE}) AS r FROM {_LINES} GROUP BY 1),
b AS (SELECT order_customer_id AS customer_id, CAST(MAX(make_timestamp(order_date * 1000)) AS DATE) AS last_order,
             COUNT(*) AS orders, CAST(COALESCE(SUM(r), 0) AS DECIMAL(18,2)) AS revenue
      FROM shop_orders LEFT JOIN l ON o = order_id
      WHERE order_date IS NOT NULL AND order_customer_id IS NOT NULL AND order_status NOT IN ('CANCELED', 'SUSPECTED_FRAUD')
      GROUP BY 1)
SELECT *, CAST(1 + 5 * (RANK() OVER (ORDER BY last_order) - 1) // COUNT(*) OVER () AS INT) AS recency,
       CAST(1 + 5 * (RANK() OVER (ORDER BY orders) - 1) // COUNT(*) OVER () AS INT) AS frequency,
       CAST(1 + 5 * (RANK() OVER (ORDER BY revenue) - 1) // COUNT(*) OVER () AS INT) AS monetary FROM b
"""
