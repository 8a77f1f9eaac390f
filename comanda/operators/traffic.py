"""Traffic reports: the weekday-by-hour grid, tickets and hourly profiles.

Inputs are *timed* lines (mapped sales lines with a readable opening time and
``weekday``/``hour``). A ticket is ``order_ref`` within the scope, so equal
numbers from two branches of a tenant are one ticket; blank refs are no ticket.
Grids are dense: every scope gets all 168 cells. Each scope's sparse cells
(a fixed bound of 168) are gathered into a map and exploded over every cell
index, so the lines are read once and no cross join is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comanda.functions.numbers import sale_units

TENANT = ("company_id",)
OPEN_HOURS = (7, 23)
NO_PRODUCT = "-"


def _densify(sparse: DataFrame, by: list, cells: int, key, split: dict, values: dict) -> DataFrame:
    """Dense rows for every scope from its sparse cells, in one pass.

    Each scope's cells (at most ``cells`` of them, a fixed bound such as the
    168 weekday-hour cells) are gathered into a map keyed by ``key``; the map is
    then exploded over every cell index, so empty cells get their defaults.
    No second scan of the facts builds the spine, and no cross join is used.
    ``split`` maps output columns to expressions of the cell index ``_k``;
    ``values`` maps output columns to their default for empty cells.
    """
    packed = sparse.groupBy(*by).agg(
        F.map_from_entries(F.collect_list(F.struct(key.alias("k"), F.struct(*values).alias("v")))).alias("_m")
    )
    dense = packed.select(*by, "_m", F.explode(F.sequence(F.lit(0), F.lit(cells - 1))).alias("_k"))
    cell = F.element_at(F.col("_m"), F.col("_k"))
    return dense.select(
        *by,
        *[expr.alias(name) for name, expr in split.items()],
        *[F.coalesce(cell[name], default).alias(name) for name, default in values.items()],
    )


def _week_split():
    return {"weekday": (F.col("_k") / 24).cast("int"), "hour": (F.col("_k") % 24).cast("int")}


def _nonblank_ref():
    return F.when(F.col("order_ref") != "", F.col("order_ref"))


def cell_metrics(timed: DataFrame, by=TENANT) -> DataFrame:
    """Sparse cell aggregates: sales, distinct tickets, mean diners and line count."""
    return timed.groupBy(*by, "weekday", "hour").agg(
        F.sum("price_with_tax").alias("sales"),
        F.count_distinct(_nonblank_ref()).alias("orders"),
        F.avg(F.coalesce(F.col("diners"), F.lit(0)).cast("double")).alias("avg_diners"),
        F.count(F.lit(1)).alias("lines"),
    )


def cell_top_product(timed: DataFrame, by=TENANT) -> DataFrame:
    """Product with the most units per cell; ties to the name whose earliest line comes first."""
    per_name = timed.groupBy(*by, "weekday", "hour", "name").agg(
        F.sum(sale_units(F.col("quantity"))).alias("units"), F.min("id").alias("first_id")
    )
    return per_name.groupBy(*by, "weekday", "hour").agg(
        F.min_by("name", F.struct((-F.col("units")).alias("u"), F.col("first_id").alias("f"))).alias("top_product")
    )


GRID_METRICS = ("sales", "orders", "avg_diners", "top_product")


def traffic_grid(timed: DataFrame, by=TENANT, metrics=GRID_METRICS) -> DataFrame:
    """All 168 cells per scope with the chosen metrics (default: all four).

    Sales, orders and diners come from one aggregation and the top product
    from another; asking for metrics of one kind reads the lines once.
    """
    by = list(by)
    keys = [*by, "weekday", "hour"]
    cells = None
    if any(m in metrics for m in ("sales", "orders", "avg_diners")):
        cells = cell_metrics(timed, by)
    if "top_product" in metrics:
        top = cell_top_product(timed, by)
        cells = top if cells is None else cells.join(top, keys, "left")
    defaults = {
        "sales": F.lit(0).cast("decimal(22,2)"),
        "orders": F.lit(0).cast("long"),
        "avg_diners": F.lit(0.0),
        "top_product": F.lit(NO_PRODUCT),
    }
    key = F.col("weekday") * 24 + F.col("hour")
    dense = _densify(cells, by, 168, key, _week_split(), {m: defaults[m] for m in metrics})
    casts = {"sales": "decimal(22,2)", "orders": "long"}
    return dense.select(*keys, *[F.col(m).cast(casts[m]).alias(m) if m in casts else F.col(m) for m in metrics])


def hourly_traffic_share(timed: DataFrame, by=TENANT) -> DataFrame:
    """Percent of a scope's timed lines in each hour of the day (24 rows)."""
    by = list(by)
    counts = timed.groupBy(*by, "hour").agg(F.count(F.lit(1)).alias("n"))
    dense = _densify(counts, by, 24, F.col("hour"), {"hour": F.col("_k").cast("int")}, {"n": F.lit(0).cast("long")})
    total = F.sum("n").over(Window.partitionBy(*by))
    return dense.select(*by, "hour", (F.col("n") * 100.0 / total).alias("pct"))


def weekday_volume(timed: DataFrame, by=TENANT) -> DataFrame:
    """Timed line count per weekday (7 rows per scope, zeros included)."""
    by = list(by)
    counts = timed.groupBy(*by, "weekday").agg(F.count(F.lit(1)).alias("lines"))
    return _densify(
        counts, by, 7, F.col("weekday"), {"weekday": F.col("_k").cast("int")}, {"lines": F.lit(0).cast("long")}
    )


def ticket_rollup(timed: DataFrame, by=TENANT) -> DataFrame:
    """One row per non-blank ticket: summed sales; diners, hour and weekday of its first line."""
    first = F.min_by(F.struct("diners", "hour", "weekday"), "id")
    return (
        timed.where(F.col("order_ref") != "")
        .groupBy(*by, "order_ref")
        .agg(F.sum("price_with_tax").alias("sales"), first.alias("_f"))
        .select(
            *by,
            "order_ref",
            F.col("sales").cast("decimal(22,2)").alias("sales"),
            F.col("_f.diners").alias("diners"),
            F.col("_f.hour").alias("hour"),
            F.col("_f.weekday").alias("weekday"),
        )
    )


def traffic_kpis(timed: DataFrame, tickets: DataFrame, by=TENANT) -> DataFrame:
    """Ticket totals and means per scope, and the hour with the most timed lines."""
    by = list(by)
    hours = timed.groupBy(*by, "hour").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("first_id"))
    peak = hours.groupBy(*by).agg(
        F.min_by("hour", F.struct((-F.col("n")).alias("n"), F.col("first_id").alias("f"))).alias("peak_hour")
    )
    totals = tickets.groupBy(*by).agg(
        F.sum("sales").alias("total_sales"),
        F.count(F.lit(1)).alias("total_orders"),
        F.avg(F.coalesce(F.col("diners"), F.lit(0)).cast("double")).alias("avg_diners"),
    )
    zero = F.lit(0).cast("decimal(22,2)")
    orders = F.coalesce("total_orders", F.lit(0)).cast("long")
    sales = F.coalesce("total_sales", zero).cast("decimal(22,2)")
    return peak.join(totals, by, "left").select(
        *by,
        sales.alias("total_sales"),
        orders.alias("total_orders"),
        F.when(orders > 0, sales.cast("double") / orders).otherwise(F.lit(0.0)).alias("avg_ticket"),
        F.coalesce("avg_diners", F.lit(0.0)).alias("avg_diners"),
        "peak_hour",
    )


def hourly_ticket_profile(tickets: DataFrame, by=TENANT) -> DataFrame:
    """Mean ticket and ticket count for each hour in which tickets open; r = min(2 x orders, 30)."""
    return (
        tickets.groupBy(*by, "hour")
        .agg(F.avg(F.col("sales").cast("double")).alias("avg_ticket"), F.count(F.lit(1)).alias("orders"))
        .withColumn("r", F.least(F.col("orders") * 2, F.lit(30)).cast("long"))
    )


def hourly_metric_profile(grid: DataFrame, by=TENANT) -> DataFrame:
    """The grid collapsed over weekdays: sales and orders summed, diners = sum of cell means / 7."""
    return grid.groupBy(*by, "hour").agg(
        F.sum("sales").cast("decimal(22,2)").alias("sales"),
        F.sum("orders").cast("long").alias("orders"),
        (F.sum("avg_diners") / 7.0).alias("diners"),
    )


def _open_hours(grid: DataFrame) -> DataFrame:
    return grid.where(F.col("hour").between(*OPEN_HOURS))


def heatmap_margins(grid: DataFrame, metric: str = "sales", by=TENANT) -> DataFrame:
    """Per-hour (/7), per-weekday (/17) and grand (/119) means over opening hours 7-23."""
    by = list(by)
    cells = _open_hours(grid)
    ncols = OPEN_HOURS[1] - OPEN_HOURS[0] + 1
    sets = cells.groupingSets([[*by, "hour"], [*by, "weekday"], by], *by, "weekday", "hour").agg(
        F.sum(F.col(metric).cast("double")).alias("_sum"),
        F.grouping("weekday").alias("_gw"),
        F.grouping("hour").alias("_gh"),
    )
    divisor = (
        F.when((F.col("_gw") == 1) & (F.col("_gh") == 0), F.lit(7.0))
        .when((F.col("_gw") == 0) & (F.col("_gh") == 1), F.lit(float(ncols)))
        .otherwise(F.lit(7.0 * ncols))
    )
    return sets.select(*by, "weekday", "hour", (F.col("_sum") / divisor).alias("avg"))


def heatmap_intensity(grid: DataFrame, metric: str = "sales", by=TENANT) -> DataFrame:
    """Each opening-hours cell as a whole percent of the scope's largest such cell.

    floor(100 * value / max + 0.5), computed exactly on integers of cents;
    0 when the value or the max is 0.
    """
    by = list(by)
    cells = _open_hours(grid)
    v = (F.col(metric) * 100).cast("decimal(38,0)")
    m = (F.max(F.col(metric)).over(Window.partitionBy(*by)) * 100).cast("decimal(38,0)")
    num = v * 200 + m
    den = m * 2
    num_s = F.when(den < 0, -num).otherwise(num)
    den_s = F.abs(den)
    floor_div = (num_s - F.pmod(num_s, den_s)) / den_s
    value = F.when((v == 0) | (m == 0), F.lit(0)).otherwise(floor_div).cast("int")
    return cells.select(*by, "weekday", "hour", value.alias("intensity"))
