"""The sales mart: one fact row per clean order line, and reports that are drawn from orders and lines.

Hot products, stores and customers are combined inside each task before anything
is shuffled by them. The fact table meets the small reference tables by joins that
Spark broadcasts once it has measured them, and splits otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeload import retail
from lakeload.operators.typing import split_typed
from lakeload.plans.gold import MONEY_TOTAL
from lakeload.plans.silver import REFERENCE_TYPES, clean_operational
from lakeload.session import read_tables, run_dir
from lakeload.sources import files

#: Products of one order that a task pairs with all others at once.
PAIRED_PRODUCTS = 500


def _is_completed() -> Column:
    return F.col("status") == F.lit("completed")


def _total(column: str, kind: str = MONEY_TOTAL) -> Column:
    return F.coalesce(F.sum(column), F.lit(0)).cast(kind).alias(column)


def sales_lines(tables: dict[str, DataFrame]) -> DataFrame:
    """Every clean order line of a clean order, with what its order, customer, store and product tell about it.

    ``tables`` holds the raw operational tables, stores and products. An id that a
    clean table lacks leaves its attributes null, and so does an unknown cost. Lines
    of cancelled and returned orders stay, marked by ``status``.
    """
    items, _ = clean_operational("order_items", tables["order_items"], tables)
    orders, _ = clean_operational("retail_orders", tables["retail_orders"], tables)
    customers, _ = clean_operational("customers", tables["customers"], tables)
    stores, _ = split_typed(tables["stores"], REFERENCE_TYPES["stores"])
    products, _ = split_typed(tables["products"], REFERENCE_TYPES["products"])
    of_orders = orders.select("order_id", F.to_date("order_ts").alias("order_date"), "status", "channel", "promo_id", "customer_id", "store_id")
    # Attributes join their orders first: there are fewer of them than of lines.
    placed = of_orders.join(customers.select("customer_id", "loyalty_tier"), "customer_id", "left").join(stores.select("store_id", "region"), "store_id", "left")
    lines = items.select("order_item_id", "order_id", "product_id", "quantity", "line_total").join(placed, "order_id")
    sold = lines.join(products.select("product_id", "category", "supplier_id", "cost_price"), "product_id", "left")
    cost = (F.col("quantity").cast("decimal(10,0)") * F.col("cost_price")).cast(MONEY_TOTAL)
    return sold.withColumn("line_cost", cost).select(
        "order_item_id",
        "order_id",
        "order_date",
        "status",
        "channel",
        "promo_id",
        "customer_id",
        "loyalty_tier",
        "store_id",
        "region",
        "product_id",
        "category",
        "supplier_id",
        "quantity",
        "line_total",
        "line_cost",
        (F.col("line_total") - F.col("line_cost")).cast("decimal(25,2)").alias("margin"),
    )


def gold_sales_lines(spark: SparkSession, root: str) -> DataFrame:
    """The sales fact table: every clean order line with its attributes, cost and margin."""
    target = f"{run_dir(spark, 'sales_lines')}/sales_lines"
    files.snapshot_write(sales_lines(read_tables(spark, root, [*retail.OPERATIONAL, "stores", "products"])), target)
    return files.read_snapshot(spark, target)


def _with_subtotals(rows: DataFrame, column: str) -> DataFrame:
    """Each row twice: with its ``column``, and without it, which ``by_<column>`` tells apart from a missing value."""
    twice = rows.withColumn(f"by_{column}", F.explode(F.array(F.lit(True), F.lit(False))))
    return twice.withColumn(column, F.when(F.col(f"by_{column}"), F.col(column)))


def sales_report(lines: DataFrame) -> DataFrame:
    """Completed sales by month at four levels: region and category, region, category, and the whole month.

    ``lines`` is the sales fact table, in which an order has one day, region and
    customer. Orders and customers count once in each group. They are counted in
    steps: lines are summed by order, orders by customer, and customers by group, so
    that no task has to hold a group's ids. Regions are left out only once orders are
    counted, when there are fewer rows.
    """
    sums = {"units": "bigint", "revenue": MONEY_TOTAL, "margin": "decimal(35,2)"}
    totals = [_total(c, kind) for c, kind in sums.items()]
    sold = lines.where(_is_completed()).select(
        F.trunc("order_date", "month").alias("month"),
        "region",
        F.lower("category").alias("category"),
        "order_id",
        "customer_id",
        F.col("quantity").alias("units"),
        F.col("line_total").alias("revenue"),
        "margin",
    )
    group = ["month", "region", "category", "by_category"]
    orders = _with_subtotals(sold, "category").groupBy(*group, "order_id", "customer_id").agg(*totals)
    by_customer = orders.groupBy(*group, "customer_id").agg(F.count(F.lit(1)).alias("orders"), *totals)
    group.append("by_region")
    customers = _with_subtotals(by_customer, "region").groupBy(*group, "customer_id").agg(F.sum("orders").alias("orders"), *totals)
    report = customers.groupBy(*group).agg(F.sum("orders").alias("orders"), F.count("customer_id").alias("customers"), *totals)
    level = F.when(F.col("by_region") & F.col("by_category"), "region_category").when(F.col("by_region"), "region")
    level = level.when(F.col("by_category"), "category").otherwise("month")
    return report.select(level.alias("level"), "month", "region", "category", "orders", "customers", *sums)


def gold_sales_report(spark: SparkSession, root: str) -> DataFrame:
    """Completed sales and margin by month, region and category, with subtotals that count orders and customers once."""
    return sales_report(sales_lines(read_tables(spark, root, [*retail.OPERATIONAL, "stores", "products"])))


def products_bought_together(lines: DataFrame) -> DataFrame:
    """Every two different products that share an order: in how many, and how much more often than chance.

    ``lines`` has ``order_id`` and ``product_id``; lines without one of them are left
    out. A product counts once in an order. An order of many products is dealt over
    several tasks, each of which pairs some of its products with all of them.
    """
    held = lines.where("order_id is not null and product_id is not null").select("order_id", "product_id").distinct()
    parts = held.groupBy("order_id").agg(F.ceil(F.count(F.lit(1)) / PAIRED_PRODUCTS).cast("int").alias("parts")).where("parts > 1")
    dealt = held.join(parts, "order_id", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    some = dealt.select("order_id", F.col("product_id").alias("product_a"), F.pmod(F.xxhash64("product_id"), F.col("parts")).cast("int").alias("part"))
    every = dealt.select("order_id", F.col("product_id").alias("product_b"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    pairs = some.join(every, ["order_id", "part"]).where(F.col("product_a") < F.col("product_b"))
    together = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
    orders = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    total = held.select("order_id").distinct().agg(F.count(F.lit(1)).alias("total"))
    joined = together.join(orders.select(F.col("product_id").alias("product_a"), F.col("orders").alias("orders_a")), "product_a").join(
        orders.select(F.col("product_id").alias("product_b"), F.col("orders").alias("orders_b")), "product_b"
    )
    lift = F.col("orders_together").cast("double") * F.col("total") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    # The total is a single row.
    return joined.join(F.broadcast(total)).select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


def gold_products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Which products are bought in the same order, how often, and how much more often than chance."""
    tables = read_tables(spark, root, ["order_items", "retail_orders"])
    lines, _ = clean_operational("order_items", tables["order_items"], tables)
    return products_bought_together(lines)


def customer_cohorts(orders: DataFrame) -> DataFrame:
    """Per week of customers' first orders and weeks since: who ordered, how often, and what they spent.

    Weeks start on Monday. Orders without a customer are left out. Each customer's
    orders are summed by week first, so a customer of very many orders is a few rows.
    """
    week = F.trunc("order_ts", "week")
    spent = F.sum(F.when(_is_completed(), F.col("total_amount")))
    weekly = orders.where("customer_id is not null").groupBy("customer_id", week.alias("week")).agg(F.count(F.lit(1)).alias("orders"), spent.alias("spent"))
    first = weekly.groupBy("customer_id").agg(F.min("week").alias("cohort_week"))
    since = F.floor(F.date_diff("week", "cohort_week") / 7).cast("int")
    active = weekly.join(first, "customer_id").groupBy("cohort_week", since.alias("weeks_since")).agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.sum("orders").alias("orders"),
        F.coalesce(F.sum("spent"), F.lit(0)).cast(MONEY_TOTAL).alias("completed_spend"),
    )
    sizes = first.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    return active.join(sizes, "cohort_week").select("cohort_week", "weeks_since", "cohort_size", "active_customers", "orders", "completed_spend")


def gold_customer_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """How many customers of each first-order week order again in later weeks, and what they spend."""
    return customer_cohorts(read_tables(spark, root, ["retail_orders"])["retail_orders"])


def line_discounts(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Each order's discount shared among its lines in proportion to their totals, exact to the hundredth.

    Shares are rounded down, and the hundredths left over go one each to the first
    lines by id. An order whose lines are all worth 0 shares equally. Amounts are
    not negative, as in the clean tables. All is counted in whole hundredths.
    """
    lines = items.select("order_item_id", "order_id", "product_id", "line_total").join(orders.select("order_id", "discount_amount"), "order_id")
    order = Window.partitionBy("order_id")
    cents = {"__discount": "discount_amount", "__line": "line_total"}
    counted = lines.withColumns({name: (F.col(c) * 100).cast("decimal(16,0)") for name, c in cents.items()})
    summed = counted.withColumns({"__lines": F.sum("__line").over(order), "__count": F.count(F.lit(1)).over(order)})
    by_value = F.expr("(__discount * __line) div nullif(__lines, 0)")
    shared = summed.withColumn("__share", F.coalesce(by_value, F.expr("__discount div __count")))
    left_over = F.col("__discount") - F.sum("__share").over(order)
    extra = (F.row_number().over(order.orderBy("order_item_id")) <= left_over).cast("int")
    share = ((F.col("__share") + extra).cast("decimal(16,0)") / 100).cast("decimal(14,2)")
    return shared.withColumn("discount_share", share).select(
        "order_item_id",
        "order_id",
        "product_id",
        "line_total",
        "discount_share",
        (F.col("line_total") - F.col("discount_share")).cast("decimal(15,2)").alias("net_total"),
    )


def gold_line_discounts(spark: SparkSession, root: str) -> DataFrame:
    """Every clean order line with its share of the order's discount, to report product sales after discounts."""
    tables = read_tables(spark, root, ["order_items", "retail_orders", "customers"])
    items, _ = clean_operational("order_items", tables["order_items"], tables)
    orders, _ = clean_operational("retail_orders", tables["retail_orders"], tables)
    target = f"{run_dir(spark, 'line_discounts')}/line_discounts"
    files.snapshot_write(line_discounts(items, orders), target)
    return files.read_snapshot(spark, target)


def reorder_levels(lines: DataFrame, suppliers: DataFrame) -> DataFrame:
    """The most units of a product that a store sold within its supplier's lead time, in any stretch of days.

    ``lines`` is the sales fact table, ``suppliers`` the typed reference file. Lines
    are summed by day first, so a hot product is a row per store and day. Each day's
    units then count from that day and stop counting once the lead time has passed:
    the highest running total is the peak.
    """
    pair = ["store_id", "product_id"]
    units = F.sum("quantity").cast("bigint").alias("units")
    daily = lines.where(_is_completed()).groupBy(*pair, "supplier_id", F.unix_date("order_date").cast("bigint").alias("day")).agg(units)
    timed = daily.join(suppliers.select("supplier_id", "lead_time_days"), "supplier_id", "left")
    stop = F.when(F.col("lead_time_days") >= 1, F.struct((F.col("day") + F.col("lead_time_days")).alias("day"), (-F.col("units")).alias("units")))
    steps = F.array(F.struct("day", "units"), stop)
    stepped = timed.select(*pair, "lead_time_days", F.explode(F.filter(steps, lambda s: s.isNotNull())).alias("step"))
    by_day = stepped.groupBy(*pair, "lead_time_days", "step.day").agg(
        F.sum("step.units").alias("change"), F.sum(F.greatest("step.units", F.lit(0))).alias("units")
    )
    running = F.sum("change").over(Window.partitionBy(*pair).orderBy("day"))
    peak = F.max(F.when(F.col("lead_time_days") >= 1, F.col("running")))
    levels = by_day.withColumn("running", running).groupBy(*pair).agg(
        F.max("lead_time_days").alias("lead_time_days"), F.sum("units").alias("units_sold"), peak.alias("peak_units")
    )
    return levels.select(*pair, "lead_time_days", "units_sold", "peak_units")


def gold_reorder_levels(spark: SparkSession, root: str) -> DataFrame:
    """How much stock of each product a store needs to last through the supplier's lead time at its busiest."""
    tables = read_tables(spark, root, [*retail.OPERATIONAL, "stores", "products", "suppliers"])
    suppliers, _ = split_typed(tables["suppliers"], REFERENCE_TYPES["suppliers"])
    target = f"{run_dir(spark, 'reorder_levels')}/reorder_levels"
    files.snapshot_write(reorder_levels(sales_lines(tables), suppliers), target)
    return files.read_snapshot(spark, target)


def order_documents(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per order with its lines and its payments as lists, sorted by id; empty lists where there are none.

    Lines and payments are gathered by order apart from each other, so neither
    multiplies the other.
    """
    documents = orders.select("order_id", "customer_id", "store_id", "order_ts", "status", "total_amount")
    parts = {
        "lines": (items, ["order_item_id", "product_id", "quantity", "line_total"]),
        "payments": (payments, ["payment_id", "payment_ts", "payment_method", "payment_status", "amount"]),
    }
    for name, (rows, fields) in parts.items():
        listed = rows.groupBy("order_id").agg(F.sort_array(F.collect_list(F.struct(*fields))).alias(name))
        documents = documents.join(listed, "order_id", "left").withColumn(name, F.coalesce(name, F.array()))
    return documents


def gold_order_documents(spark: SparkSession, root: str) -> DataFrame:
    """One nested document per clean order with its clean lines and payments, written as JSON Lines."""
    tables = read_tables(spark, root, retail.OPERATIONAL)
    clean = [clean_operational(t, tables[t], tables)[0] for t in ("retail_orders", "order_items", "payments")]
    documents = order_documents(*clean)
    target = f"{run_dir(spark, 'order_documents')}/order_documents"
    exact = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    files.jsonl_land(documents, target, **exact)
    return files.jsonl_scan(spark, target, documents.schema, **exact)
