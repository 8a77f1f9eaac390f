"""Portfolio reports (ABC / Pareto) for every tenant and each of its branches.

A *scope* is the tenant whole (``scope = 'total'``) or one restaurant
(``scope`` = its id as text). Lines are aggregated once per restaurant, and
the tenant scope is rolled up from those partial results, so the fact rows are
shuffled once. Tickets in a scope are ``order_ref`` values: all blank-ref
lines form one pseudo-ticket, and equal refs of two branches merge in 'total'.
Rankings break ties by name (binary order).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TOTAL = "total"
SCOPE = ("company_id", "scope")
#: What the reports read of a mapped line.
LINE_COLUMNS = ("company_id", "restaurant_id", "order_ref", "name", "quantity", "diners", "price_with_tax")
A_LIMIT, B_LIMIT = 80, 95  # cumulative share thresholds, in percent


def _with_scopes(per_branch: DataFrame, keys: list, aggs: dict) -> DataFrame:
    """Union the per-restaurant rows (scope = id) with their roll-up to the tenant (scope 'total')."""
    branch = per_branch.withColumn("scope", F.col("restaurant_id").cast("string")).drop("restaurant_id")
    total = (
        per_branch.groupBy("company_id", *keys)
        .agg(*[fn(F.col(c)).alias(c) for c, fn in aggs.items()])
        .withColumn("scope", F.lit(TOTAL))
    )
    cols = ["company_id", "scope", *keys, *aggs]
    return branch.select(*cols).unionByName(total.select(*cols))


def key_totals(mapped: DataFrame, key: str = "name") -> DataFrame:
    """Revenue and raw quantity per scope and key (product name or category)."""
    per_branch = mapped.groupBy("company_id", "restaurant_id", F.col(key).alias("name")).agg(
        F.sum("price_with_tax").alias("revenue"), F.sum("quantity").alias("quantity")
    )
    out = _with_scopes(per_branch, ["name"], {"revenue": F.sum, "quantity": F.sum})
    return out.withColumns(
        {"revenue": F.col("revenue").cast("decimal(22,2)"), "quantity": F.col("quantity").cast("decimal(20,2)")}
    )


def scope_tickets(mapped: DataFrame) -> DataFrame:
    """Per scope and ticket: revenue and the largest diners of its lines."""
    per_branch = mapped.groupBy("company_id", "restaurant_id", "order_ref").agg(
        F.sum("price_with_tax").alias("revenue"), F.max("diners").alias("diners")
    )
    return _with_scopes(per_branch, ["order_ref"], {"revenue": F.sum, "diners": F.max})


def branch_kpis(mapped: DataFrame) -> DataFrame:
    """Tickets, mean ticket revenue and mean ticket diners per scope."""
    return scope_tickets(mapped).groupBy(*SCOPE).agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg(F.col("revenue").cast("double")).alias("avg_ticket"),
        F.avg(F.col("diners").cast("double")).alias("avg_diners"),
    )


def _ranked(totals: DataFrame, measure: str) -> DataFrame:
    w = Window.partitionBy(*SCOPE).orderBy(F.col(measure).desc(), F.col("name"))
    return totals.withColumn("rank", F.row_number().over(w))


def pareto_top(totals: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-revenue keys per scope."""
    return _ranked(totals, "revenue").where(F.col("rank") <= k).select(*SCOPE, "rank", "name", "revenue")


def anchor_products(totals: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` keys with the most raw quantity per scope."""
    return _ranked(totals, "quantity").where(F.col("rank") <= k).select(*SCOPE, "rank", "name", "quantity")


def abc_classes(totals: DataFrame, measure: str = "revenue") -> DataFrame:
    """A / B / C by running share of ``measure`` (rows frame, the row itself included).

    cumulative <= 0.80 is A, <= 0.95 is B, else C, compared exactly as
    ``100 * running <= 80 * total``; the key that crosses a threshold takes the
    lower class. When the scope total is <= 0, share is 0 and cumulative is
    the key's own value.
    """
    order = Window.partitionBy(*SCOPE).orderBy(F.col(measure).desc(), F.col("name"))
    running = F.sum(measure).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    total = F.sum(measure).over(Window.partitionBy(*SCOPE))
    out = totals.withColumns(
        {"rank": F.row_number().over(order), "_run": running, "_total": total}
    )
    positive = F.col("_total") > 0
    # Exact comparison of cumulative with the thresholds.
    value = F.when(positive, F.col("_run")).otherwise(F.col(measure))
    scale = F.when(positive, F.col("_total")).otherwise(F.lit(1))
    cls = (
        F.when(value * 100 <= scale * A_LIMIT, F.lit("A"))
        .when(value * 100 <= scale * B_LIMIT, F.lit("B"))
        .otherwise(F.lit("C"))
    )
    share = F.when(positive, F.col(measure).cast("double") / F.col("_total").cast("double")).otherwise(F.lit(0.0))
    cumulative = F.when(positive, F.col("_run").cast("double") / F.col("_total").cast("double")).otherwise(
        F.col(measure).cast("double")
    )
    return out.select(
        *SCOPE, "name", "rank", "revenue", "quantity", share.alias("share"), cumulative.alias("cumulative"),
        cls.alias("abc"),
    )


def abc_shortlist(abc: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best-ranked members of each ABC class per scope."""
    w = Window.partitionBy(*SCOPE, "abc").orderBy("rank")
    return (
        abc.withColumn("position", F.row_number().over(w))
        .where(F.col("position") <= k)
        .select(*SCOPE, "abc", "position", "name")
    )


def branch_tickets(mapped: DataFrame, key: str = "name") -> DataFrame:
    """One row per restaurant and ticket with its distinct keys, ``names``, in ascending order."""
    named = mapped.where(F.col("company_id").isNotNull() & F.col("order_ref").isNotNull())
    return named.groupBy("company_id", "restaurant_id", "order_ref").agg(F.sort_array(F.collect_set(key)).alias("names"))


def _pairs_counted(tickets: DataFrame) -> DataFrame:
    """Tickets per scope and pair ``p1 < p2`` of their ``names``, which are in ascending order."""
    first = tickets.where(F.size("names") > 1).select(*SCOPE, "names", F.posexplode("names").alias("_at", "p1"))
    later = F.slice("names", F.col("_at") + 2, F.size("names"))
    return first.select(*SCOPE, "p1", F.explode(later).alias("p2")).groupBy(*SCOPE, "p1", "p2").agg(F.count(F.lit(1)).alias("count"))


def pair_counts(tickets: DataFrame, min_count: int = 2) -> DataFrame:
    """Tickets per scope and unordered pair of distinct keys (p1 < p2) from :func:`branch_tickets`, counts >= ``min_count``.

    Lines without a ticket number form one pseudo-ticket per scope, which can
    hold a whole menu. It adds at most 1 to a pair, so unless single
    occurrences are asked for, it only counts for pairs that a real ticket has
    too, and is never expanded into its own pairs.
    """
    branch = tickets.where(F.col("restaurant_id").isNotNull()).withColumn("scope", F.col("restaurant_id").cast("string"))
    blank = F.col("order_ref") == ""
    real = (lambda rows: rows.where(~blank)) if min_count > 1 else (lambda rows: rows)
    # Keys come one by one, so that a number used by all restaurants holds each key once, not once for each of them.
    sold = real(tickets).select("company_id", F.lit(TOTAL).alias("scope"), "order_ref", F.explode("names").alias("name"))
    total = sold.groupBy(*SCOPE, "order_ref").agg(F.sort_array(F.collect_set("name")).alias("names")).drop("order_ref")
    pairs = _pairs_counted(real(branch).select(*SCOPE, "names").unionByName(total))
    if min_count > 1:
        menu = branch.unionByName(tickets.withColumn("scope", F.lit(TOTAL))).where(blank).select(*SCOPE, F.explode("names").alias("name")).distinct()
        for side in ("p1", "p2"):
            held = menu.select(*SCOPE, F.col("name").alias(side), F.lit(1).alias(f"_{side}"))
            pairs = pairs.join(held, [*SCOPE, side], "left")
        in_both = F.when(F.col("_p1").isNotNull() & F.col("_p2").isNotNull(), 1).otherwise(0)
        pairs = pairs.withColumn("count", F.col("count") + in_both)
    return pairs.select(*SCOPE, "p1", "p2", F.col("count").cast("long").alias("count")).where(F.col("count") >= min_count)


def pair_cooccurrence(mapped: DataFrame, key: str = "name", min_count: int = 2) -> DataFrame:
    """Tickets per unordered pair of distinct keys per scope, keeping counts >= ``min_count`` (see :func:`pair_counts`)."""
    return pair_counts(branch_tickets(mapped, key), min_count)


def rank_classes(revenue_by_name: DataFrame, scope_cols=("scope",)) -> DataFrame:
    """Classes by rank position: rank <= floor(0.2 n) is A, <= floor(0.5 n) is B, else C.

    Shortlists the first 5 A and B names and the last 5 C names.
    """
    scope_cols = list(scope_cols)
    w = Window.partitionBy(*scope_cols)
    ranked = revenue_by_name.withColumn(
        "rank", F.row_number().over(w.orderBy(F.col("revenue").desc(), F.col("name")))
    ).withColumn("_n", F.count(F.lit(1)).over(w))
    a_max = F.floor(F.col("_n") * 2 / 10)
    b_max = F.floor(F.col("_n") * 5 / 10)
    cls = F.when(F.col("rank") <= a_max, "A").when(F.col("rank") <= b_max, "B").otherwise("C")
    ranked = ranked.withColumn("abc", cls)
    wc = Window.partitionBy(*scope_cols, "abc")
    pos = F.row_number().over(wc.orderBy("rank"))
    pos_last = F.row_number().over(wc.orderBy(F.col("rank").desc()))
    short = F.when(F.col("abc") == "C", pos_last <= 5).otherwise(pos <= 5)
    return ranked.select(*scope_cols, "name", "rank", "revenue", "abc", short.alias("shortlisted"))


def unit_priced_scopes(lines: DataFrame) -> DataFrame:
    """Revenue per name for all branches ('total') and each branch, from unit-priced lines."""
    named = lines.where(F.col("name").isNotNull())
    per_branch = named.groupBy("branch", "name").agg(F.sum("revenue").alias("revenue"))
    total = per_branch.groupBy("name").agg(F.sum("revenue").alias("revenue")).withColumn("scope", F.lit(TOTAL))
    branch = per_branch.select(F.col("branch").cast("string").alias("scope"), "name", "revenue")
    return branch.unionByName(total.select("scope", "name", "revenue"))


def unit_priced_kpis(lines: DataFrame) -> DataFrame:
    """Tickets (order_ref, NULL dropped), mean ticket revenue and mean max diners per scope."""
    t = lines.where(F.col("order_ref").isNotNull())
    per_branch = t.groupBy("branch", "order_ref").agg(
        F.sum("revenue").alias("revenue"), F.max("diners").alias("diners")
    )
    total = per_branch.groupBy("order_ref").agg(F.sum("revenue").alias("revenue"), F.max("diners").alias("diners"))
    both = per_branch.select(F.col("branch").cast("string").alias("scope"), "order_ref", "revenue", "diners").unionByName(
        total.select(F.lit(TOTAL).alias("scope"), "order_ref", "revenue", "diners")
    )
    return both.groupBy("scope").agg(
        F.count(F.lit(1)).alias("orders"), F.avg("revenue").alias("avg_ticket"), F.avg("diners").alias("avg_diners")
    )


def unit_priced_quantities(lines: DataFrame) -> DataFrame:
    named = lines.where(F.col("name").isNotNull())
    per_branch = named.groupBy("branch", "name").agg(F.sum("quantity").alias("quantity"))
    total = per_branch.groupBy("name").agg(F.sum("quantity").alias("quantity")).withColumn("scope", F.lit(TOTAL))
    branch = per_branch.select(F.col("branch").cast("string").alias("scope"), "name", "quantity")
    return branch.unionByName(total.select("scope", "name", "quantity"))
