"""Reference SQL (DuckDB dialect) for the traffic, portfolio and basket reports."""

from comanda.plans.sales_sql import MAPPED_CTE, TIMED_CTE


def _units(q: str) -> str:
    return f"(CASE WHEN coalesce({q}, 0) = 0 THEN 1 ELSE trunc({q})::BIGINT END)"


_GRID = f"""{TIMED_CTE},
tenants AS (SELECT DISTINCT company_id FROM timed),
spine AS (
  SELECT company_id, w.weekday, h.hour FROM tenants, range(7) w(weekday), range(24) h(hour)
),
cells AS (
  SELECT company_id, weekday, hour, sum(price_with_tax) AS sales,
         count(DISTINCT CASE WHEN order_ref <> '' THEN order_ref END) AS orders,
         avg(coalesce(diners, 0)::DOUBLE) AS avg_diners
  FROM timed GROUP BY company_id, weekday, hour
),
per_name AS (
  SELECT company_id, weekday, hour, name, sum({_units('quantity')}) AS units, min(id) AS first_id
  FROM timed GROUP BY company_id, weekday, hour, name
),
tops AS (
  SELECT company_id, weekday, hour, arg_min(name, (-units, first_id)) AS top_product
  FROM per_name GROUP BY company_id, weekday, hour
),
grid AS (
  SELECT s.company_id, s.weekday, s.hour, coalesce(c.sales, 0) AS sales, coalesce(c.orders, 0) AS orders,
         coalesce(c.avg_diners, 0) AS avg_diners, coalesce(t.top_product, '-') AS top_product
  FROM spine s LEFT JOIN cells c USING (company_id, weekday, hour) LEFT JOIN tops t USING (company_id, weekday, hour)
)"""

TRAFFIC_REPORT = f"""WITH {_GRID}
SELECT company_id, weekday, hour, sales, orders, avg_diners, top_product FROM grid"""

HEATMAP_SALES = f"WITH {_GRID}\nSELECT company_id, weekday, hour, sales FROM grid"
HEATMAP_ORDERS = f"WITH {_GRID}\nSELECT company_id, weekday, hour, orders FROM grid"
HEATMAP_DINERS = f"WITH {_GRID}\nSELECT company_id, weekday, hour, avg_diners FROM grid"
HEATMAP_TOP_PRODUCT = f"WITH {_GRID}\nSELECT company_id, weekday, hour, top_product FROM grid"

HOURLY_TRAFFIC_SHARE = f"""WITH {TIMED_CTE},
tenants AS (SELECT company_id, count(*) AS n FROM timed GROUP BY company_id),
hours AS (SELECT company_id, hour, count(*) AS n FROM timed GROUP BY company_id, hour)
SELECT t.company_id, h.hour, 100.0 * coalesce(x.n, 0) / t.n AS pct
FROM tenants t CROSS JOIN range(24) h(hour) LEFT JOIN hours x ON x.company_id = t.company_id AND x.hour = h.hour"""

WEEKDAY_VOLUME = f"""WITH {TIMED_CTE},
tenants AS (SELECT DISTINCT company_id FROM timed),
days AS (SELECT company_id, weekday, count(*) AS n FROM timed GROUP BY company_id, weekday)
SELECT t.company_id, w.weekday, coalesce(d.n, 0) AS lines
FROM tenants t CROSS JOIN range(7) w(weekday) LEFT JOIN days d ON d.company_id = t.company_id AND d.weekday = w.weekday"""

_TICKETS = f"""{TIMED_CTE},
tickets AS (
  SELECT company_id, order_ref, sum(price_with_tax) AS sales, arg_min(diners, id) AS diners,
         arg_min(hour, id) AS hour, arg_min(weekday, id) AS weekday
  FROM timed WHERE order_ref <> '' GROUP BY company_id, order_ref
)"""

TICKET_ROLLUP = f"WITH {_TICKETS}\nSELECT company_id, order_ref, sales, diners, hour, weekday FROM tickets"

TRAFFIC_KPIS = f"""WITH {_TICKETS},
hours AS (SELECT company_id, hour, count(*) AS n, min(id) AS first_id FROM timed GROUP BY company_id, hour),
peak AS (SELECT company_id, arg_min(hour, (-n, first_id)) AS peak_hour FROM hours GROUP BY company_id),
totals AS (
  SELECT company_id, sum(sales) AS total_sales, count(*) AS total_orders, avg(coalesce(diners, 0)::DOUBLE) AS d
  FROM tickets GROUP BY company_id
)
SELECT p.company_id, coalesce(t.total_sales, 0) AS total_sales, coalesce(t.total_orders, 0) AS total_orders,
       CASE WHEN coalesce(t.total_orders, 0) > 0 THEN t.total_sales::DOUBLE / t.total_orders ELSE 0 END AS avg_ticket,
       coalesce(t.d, 0) AS avg_diners, p.peak_hour
FROM peak p LEFT JOIN totals t USING (company_id)"""

HOURLY_TICKET_PROFILE = f"""WITH {_TICKETS}
SELECT company_id, hour, avg(sales::DOUBLE) AS avg_ticket, count(*) AS orders, least(2 * count(*), 30) AS r
FROM tickets GROUP BY company_id, hour"""

HOURLY_METRIC_PROFILE = f"""WITH {_GRID}
SELECT company_id, hour, sum(sales) AS sales, sum(orders) AS orders, sum(avg_diners) / 7 AS diners
FROM grid GROUP BY company_id, hour"""

HEATMAP_MARGINS = f"""WITH {_GRID},
open_cells AS (SELECT * FROM grid WHERE hour BETWEEN 7 AND 23)
SELECT company_id, NULL::INT AS weekday, hour, sum(sales)::DOUBLE / 7 AS avg FROM open_cells GROUP BY company_id, hour
UNION ALL
SELECT company_id, weekday, NULL::INT, sum(sales)::DOUBLE / 17 FROM open_cells GROUP BY company_id, weekday
UNION ALL
SELECT company_id, NULL::INT, NULL::INT, sum(sales)::DOUBLE / 119 FROM open_cells GROUP BY company_id"""

HEATMAP_INTENSITY = f"""WITH {_GRID},
open_cells AS (SELECT *, max(sales) OVER (PARTITION BY company_id) AS mx FROM grid WHERE hour BETWEEN 7 AND 23),
fractions AS (
  SELECT *, sign(mx) * (200 * sales * 100 + mx * 100)::HUGEINT AS num, abs(2 * mx * 100)::HUGEINT AS den
  FROM open_cells
)
SELECT company_id, weekday, hour,
       CASE WHEN sales = 0 OR mx = 0 THEN 0
            WHEN num >= 0 THEN num // den
            ELSE -((-num + den - 1) // den) END::INT AS intensity
FROM fractions"""

# Portfolio: scopes 'total' and each restaurant.
_SCOPED = f"""{MAPPED_CTE},
scoped AS (
  SELECT *, 'total' AS scope FROM mapped
  UNION ALL
  SELECT *, restaurant_id::VARCHAR AS scope FROM mapped
),
totals AS (
  SELECT company_id, scope, name, sum(price_with_tax) AS revenue, sum(quantity) AS quantity
  FROM scoped GROUP BY company_id, scope, name
)"""

BRANCH_KPIS = f"""WITH {_SCOPED},
tickets AS (
  SELECT company_id, scope, order_ref, sum(price_with_tax) AS revenue, max(diners) AS diners
  FROM scoped GROUP BY company_id, scope, order_ref
)
SELECT company_id, scope, count(*) AS orders, avg(revenue::DOUBLE) AS avg_ticket, avg(diners::DOUBLE) AS avg_diners
FROM tickets GROUP BY company_id, scope"""

PARETO_TOP = f"""WITH {_SCOPED},
ranked AS (SELECT *, row_number() OVER (PARTITION BY company_id, scope ORDER BY revenue DESC, name) AS rank
           FROM totals)
SELECT company_id, scope, rank, name, revenue FROM ranked WHERE rank <= 10"""

ANCHOR_PRODUCTS = f"""WITH {_SCOPED},
ranked AS (SELECT *, row_number() OVER (PARTITION BY company_id, scope ORDER BY quantity DESC, name) AS rank
           FROM totals)
SELECT company_id, scope, rank, name, quantity FROM ranked WHERE rank <= 3"""


def _abc(measure: str) -> str:
    return f"""WITH {_SCOPED},
ranked AS (
  SELECT *, row_number() OVER w AS rank,
         sum({measure}) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running,
         sum({measure}) OVER (PARTITION BY company_id, scope) AS total
  FROM totals WINDOW w AS (PARTITION BY company_id, scope ORDER BY {measure} DESC, name)
)
SELECT company_id, scope, name, rank, revenue, quantity,
       CASE WHEN total > 0 THEN {measure}::DOUBLE / total::DOUBLE ELSE 0 END AS share,
       CASE WHEN total > 0 THEN running::DOUBLE / total::DOUBLE ELSE {measure}::DOUBLE END AS cumulative,
       CASE WHEN total > 0 THEN
              CASE WHEN running * 100 <= total * 80 THEN 'A' WHEN running * 100 <= total * 95 THEN 'B' ELSE 'C' END
            ELSE CASE WHEN {measure} * 100 <= 80 THEN 'A' WHEN {measure} * 100 <= 95 THEN 'B' ELSE 'C' END
       END AS abc
FROM ranked"""


ABC_REVENUE = _abc("revenue")
ABC_QUANTITY = _abc("quantity")

ABC_SHORTLIST = f"""WITH abc AS ({ABC_REVENUE}),
pos AS (SELECT *, row_number() OVER (PARTITION BY company_id, scope, abc ORDER BY rank) AS position FROM abc)
SELECT company_id, scope, abc, position, name FROM pos WHERE position <= 5"""

PAIR_COOCCURRENCE = f"""WITH {_SCOPED},
baskets AS (SELECT DISTINCT company_id, scope, order_ref, name FROM scoped)
SELECT a.company_id, a.scope, a.name AS p1, b.name AS p2, count(*) AS count
FROM baskets a JOIN baskets b
  ON a.company_id = b.company_id AND a.scope = b.scope AND a.order_ref = b.order_ref AND a.name < b.name
GROUP BY a.company_id, a.scope, a.name, b.name
HAVING count(*) > 1"""

# Market basket: baskets are (company_id, order_ref) with a non-blank ref.
_BASKETS = f"""{MAPPED_CTE},
items AS (
  SELECT company_id, order_ref, name, min(id) AS first_id
  FROM mapped WHERE order_ref <> '' GROUP BY company_id, order_ref, name
),
n_baskets AS (SELECT company_id, count(DISTINCT order_ref) AS total_orders FROM items GROUP BY company_id),
freq AS (
  SELECT i.company_id, i.name, count(*) AS baskets, any_value(n.total_orders) AS total_orders,
         min(i.first_id) AS first_id
  FROM items i JOIN n_baskets n USING (company_id) GROUP BY i.company_id, i.name
),
cand AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY company_id ORDER BY baskets DESC, first_id) AS r FROM freq
  ) WHERE r <= 100
),
pair_counts AS (
  SELECT a.company_id, a.name AS p1, b.name AS p2, count(*) AS n
  FROM items a JOIN items b ON a.company_id = b.company_id AND a.order_ref = b.order_ref AND a.name < b.name
  WHERE (a.company_id, a.name) IN (SELECT company_id, name FROM cand)
    AND (b.company_id, b.name) IN (SELECT company_id, name FROM cand)
  GROUP BY a.company_id, a.name, b.name
),
scored AS (
  SELECT p.company_id, p.p1, p.p2, p.n AS frequency, p.n::DOUBLE / c1.total_orders AS support,
         p.n::DOUBLE / c1.baskets AS conf_1_2, p.n::DOUBLE / c2.baskets AS conf_2_1,
         (p.n * c1.total_orders)::DOUBLE / (c1.baskets * c2.baskets)::DOUBLE AS lift
  FROM pair_counts p
  JOIN cand c1 ON c1.company_id = p.company_id AND c1.name = p.p1
  JOIN cand c2 ON c2.company_id = p.company_id AND c2.name = p.p2
  WHERE 10 * p.n::HUGEINT * c1.total_orders > 11 * c1.baskets::HUGEINT * c2.baskets
),
pairs AS (
  SELECT * EXCLUDE (r) FROM (
    SELECT *, row_number() OVER (PARTITION BY company_id ORDER BY lift DESC, p1, p2) AS r FROM scored
  ) WHERE r <= 500
)"""

PRODUCT_BASKET_FREQUENCY = f"""WITH {_BASKETS}
SELECT company_id, name, baskets, total_orders, first_id FROM freq"""

BASKET_SIZE_DISTRIBUTION = f"""WITH {_BASKETS},
sizes AS (SELECT company_id, order_ref, count(*) AS size FROM items GROUP BY company_id, order_ref)
SELECT company_id, size, count(*) AS baskets FROM sizes GROUP BY company_id, size"""

ASSOCIATION_PAIRS = f"""WITH {_BASKETS}
SELECT company_id, p1, p2, frequency, support, conf_1_2, conf_2_1, lift FROM pairs"""

BASKET_KPIS = f"""WITH {_BASKETS},
sizes AS (SELECT company_id, order_ref, count(*) AS size FROM items GROUP BY company_id, order_ref),
avg_size AS (SELECT company_id, avg(size::DOUBLE) AS avg_size FROM sizes GROUP BY company_id),
best AS (
  SELECT company_id, count(*) AS pair_count, arg_min(p1, (-lift, p1, p2)) AS top_p1,
         arg_min(p2, (-lift, p1, p2)) AS top_p2, max(lift) AS max_lift
  FROM pairs GROUP BY company_id
)
SELECT a.company_id, a.avg_size, coalesce(b.pair_count, 0) AS pair_count, b.top_p1, b.top_p2, b.max_lift
FROM avg_size a LEFT JOIN best b USING (company_id)"""

CROSS_SELL = f"""WITH {_BASKETS},
directed AS (
  SELECT company_id, p1 AS product, p2 AS other, lift, 100 * conf_1_2 AS attach_pct FROM pairs
  UNION ALL
  SELECT company_id, p2, p1, lift, 100 * conf_2_1 FROM pairs
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY company_id, product ORDER BY lift DESC, other) AS rank FROM directed
)
SELECT company_id, product, rank, other, lift, attach_pct FROM ranked WHERE rank <= 5"""

TOP_PAIRINGS = f"""WITH {_BASKETS},
ranked AS (SELECT *, row_number() OVER (PARTITION BY company_id ORDER BY lift DESC, p1, p2) AS rank FROM pairs)
SELECT company_id, rank, p1, p2, lift, 100 * greatest(conf_1_2, conf_2_1) AS attach_rate
FROM ranked WHERE rank <= 10"""
