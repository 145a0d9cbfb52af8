"""What customers buy together, and which categories each segment buys."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import duck_sql as _sql
from shoplens.functions.joins import salted_key_join
from shoplens.functions.numeric import cents, ratio_half_up
from shoplens.functions.ranking import with_positions
from shoplens.operators.cleaning import line_amount

OFFERS = 5
MIN_SHARED_ORDERS = 5

# Orders of more products than this are paired in several tasks.
_PRODUCTS_PER_TASK = 256


def order_pairs(baskets: DataFrame, min_orders: int = MIN_SHARED_ORDERS) -> DataFrame:
    """How many orders hold both of two products, for pairs with at least ``min_orders``.

    ``baskets`` has distinct ``invoice_no`` and ``stock_code``, which may be text
    or a number.  Each pair comes once, ``stock_code`` before ``other``.  The
    products of a large order are dealt to several tasks, each of which pairs its
    share with those after it.  Orders are shuffled as lists, which are small, so
    few tasks make the pairs and most of them are added up before they are shuffled.
    """
    orders = baskets.groupBy("invoice_no").agg(F.array_sort(F.collect_list("stock_code")).alias("codes"))
    shares = F.sequence(F.lit(0), F.floor((F.size("codes") - 1) / F.lit(_PRODUCTS_PER_TASK)).cast("int"))
    dealt = orders.select("*", F.explode(shares).alias("share")).repartition("invoice_no", "share")
    start = F.col("share") * _PRODUCTS_PER_TASK + 1
    firsts = dealt.select("codes", start.alias("start"), F.posexplode(F.slice("codes", start, _PRODUCTS_PER_TASK)).alias("place", "stock_code"))
    return (
        firsts.select("stock_code", F.explode(F.slice("codes", F.col("start") + F.col("place") + 1, F.size("codes"))).alias("other"))
        .groupBy("stock_code", "other")
        .agg(F.count(F.lit(1)).alias("orders"))
        .where(F.col("orders") >= min_orders)
    )


def product_partners(baskets: DataFrame) -> DataFrame:
    """For each product, those often ordered with it, by falling confidence and then code.

    Confidence is the share of the product's orders that also hold the partner:
    its number in ``orders`` over ``sold``.  One row per product; its lists are
    bounded by the number of products.
    """
    pairs = order_pairs(baskets)
    both_ways = F.array(
        F.struct("stock_code", F.col("other").alias("partner")),
        F.struct(F.col("other").alias("stock_code"), F.col("stock_code").alias("partner")),
    )
    directed = pairs.select(F.inline(both_ways), "orders")
    ranked = F.array_sort(F.collect_list(F.struct((-F.col("orders")).alias("less"), F.col("partner"))))
    lists = directed.groupBy("stock_code").agg(ranked.alias("ranked"))
    sold = baskets.groupBy("stock_code").agg(F.count(F.lit(1)).alias("sold"))
    return lists.join(sold, "stock_code").select(
        "stock_code", "sold", F.col("ranked.partner").alias("partners"), F.transform("ranked.less", lambda n: -n).alias("orders")
    )


def best_partners(owned: DataFrame, partners: DataFrame) -> DataFrame:
    """For each product that a customer owns, its ``OFFERS`` best partners that the customer lacks.

    ``owned`` has one row per customer with the list ``codes``; ``partners`` is
    the output of :func:`product_partners`.  No later partner can be among the
    customer's best offers, so none leaves the join.
    """
    bought = owned.select("customer_id", "codes", F.explode("codes").alias("stock_code"))
    near = salted_key_join(bought, partners, "stock_code", spread_by="customer_id")
    # The customer owns at most as many of the first partners as products at all.
    first = F.slice("partners", F.lit(1), F.size("codes") + OFFERS)
    lacking = F.slice(F.array_except(first, F.col("codes")), 1, OFFERS)
    shared = lambda code: F.element_at("orders", F.array_position("partners", code).cast("int"))
    offers = F.transform(lacking, lambda code: F.struct(code.alias("partner"), (shared(code) / F.col("sold")).alias("confidence")))
    return near.select("customer_id", F.col("stock_code").alias("because_of"), F.inline(offers))


def cross_sell_offers(lines: DataFrame, scored: DataFrame, products: DataFrame, label: str = "Potential Loyalists") -> DataFrame:
    """Up to ``OFFERS`` products for each customer with ``label`` who has never bought them.

    A candidate is often ordered with a product the customer has bought;
    ``because_of`` is the one that predicts it best.  ``lines`` are clean lines,
    which may repeat; only codes listed in ``products`` count.
    """
    # Numbers in the order of the codes stand for them until the end, as they take less room.
    numbers = with_positions(products.select("stock_code").distinct(), [F.col("stock_code")], "number")
    numbers = numbers.select("stock_code", F.col("number").cast("int").alias("number"))
    listed = lines.join(numbers, "stock_code").select("invoice_no", "customer_id", F.col("number").alias("stock_code"))
    partners = product_partners(listed.select("invoice_no", "stock_code").distinct())
    chosen = scored.where(F.col("segment_label") == label).select("customer_id")
    bought = listed.select("customer_id", "stock_code").distinct().join(chosen, "customer_id", "left_semi")
    owned = bought.groupBy("customer_id").agg(F.collect_list("stock_code").alias("codes"))

    # One shuffle serves both windows.
    candidates = best_partners(owned, partners).repartition("customer_id")
    reason = F.row_number().over(Window.partitionBy("customer_id", "partner").orderBy(F.desc("confidence"), "because_of"))
    rank = F.row_number().over(Window.partitionBy("customer_id").orderBy(F.desc("confidence"), "partner"))
    offers = candidates.withColumn("reason", reason).where("reason = 1").withColumn("offer_rank", rank).where(F.col("offer_rank") <= OFFERS)
    return (
        offers.join(numbers.select("stock_code", F.col("number").alias("partner")), "partner")
        .join(numbers.select(F.col("stock_code").alias("because"), F.col("number").alias("because_of")), "because_of")
        .select("customer_id", "offer_rank", "stock_code", F.col("because").alias("because_of"), "confidence")
    )


def category_revenue_by_segment(clean: DataFrame, scored: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue of each product category within each segment, and its share of the segment's revenue.

    Products without a category or not listed form one null category; lines of
    customers without a label are left out.  Lines are added up by customer and
    product, then by label and product, before either table is joined, so
    neither a large customer nor a popular product makes a hot key.
    """
    spent = clean.groupBy("customer_id", "stock_code").agg(F.sum(line_amount()).alias("amount"))
    by_code = spent.join(scored.select("customer_id", "segment_label"), "customer_id").groupBy("segment_label", "stock_code")
    revenue = (
        by_code.agg(F.sum("amount").alias("amount"))
        .join(products.select("stock_code", "category"), "stock_code", "left")
        .groupBy("category", "segment_label")
        .agg(F.sum("amount").cast("decimal(20,2)").alias("revenue"))
    )
    # A few rows for each label.
    total = cents(F.sum("revenue").over(Window.partitionBy("segment_label")))
    share = ratio_half_up(cents(F.col("revenue")), F.greatest(total, F.lit(1)), 1, 4, 100)
    return revenue.select("category", "segment_label", "revenue", share.alias("pct_of_segment_revenue"))


# DuckDB statements over the views ``clean``, ``scored_customers`` and ``products``.
CROSS_SELL_OFFERS_SQL = """
WITH b AS (SELECT DISTINCT invoice_no, stock_code FROM clean WHERE stock_code IN (SELECT stock_code FROM products)),
n AS (SELECT stock_code, count(*) AS sold FROM b GROUP BY stock_code),
pairs AS (
    SELECT x.stock_code AS a, y.stock_code AS b, count(*) / any_value(sold) AS confidence
    FROM b AS x JOIN b AS y USING (invoice_no) JOIN n ON n.stock_code = x.stock_code
    WHERE x.stock_code <> y.stock_code
    GROUP BY a, y.stock_code HAVING count(*) >= 5
), own AS (
    SELECT DISTINCT customer_id, stock_code FROM clean
    WHERE customer_id IN (SELECT customer_id FROM scored_customers WHERE segment_label = 'Potential Loyalists')
), best AS (
    SELECT own.customer_id, pairs.b AS stock_code, max(confidence) AS confidence, arg_min(a, (-confidence, a)) AS because_of
    FROM own JOIN pairs ON pairs.a = own.stock_code
    ANTI JOIN own AS known ON known.customer_id = own.customer_id AND known.stock_code = pairs.b
    GROUP BY own.customer_id, pairs.b
)
SELECT customer_id, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY confidence DESC, stock_code) AS INTEGER) AS offer_rank,
       stock_code, because_of, confidence
FROM best QUALIFY offer_rank <= 5
"""

CATEGORY_REVENUE_BY_SEGMENT_SQL = f"""
WITH g AS (
    SELECT category, segment_label, sum(quantity * unit_price) AS amount
    FROM clean JOIN scored_customers USING (customer_id) LEFT JOIN products USING (stock_code)
    GROUP BY ALL
), t AS (
    SELECT *, {_sql.cents('amount')} AS c, sum({_sql.cents('amount')}) OVER (PARTITION BY segment_label) AS total FROM g
)
SELECT category, segment_label, CAST(amount AS DECIMAL(20,2)) AS revenue,
       {_sql.ratio('c', 'greatest(total, 1)', 1, 4, 100)} AS pct_of_segment_revenue
FROM t
"""
