"""Reference SQL (DuckDB dialect) for the till ingestion and sales reports.

Each constant states, over the stored tables registered as views under their
own names, what one report returns. The statements are written independently
of the Spark operators (ticket replacement, for instance, as a NOT EXISTS over
later uploads instead of a window), so the tests can compare the two.
"""

_WS = r"[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]"
_PLAIN = r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)"
_LAYOUT = r"([0-9]{4}-[0-9]{1,2}-[0-9]{1,2}|[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}) [0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2})?"


def _clean(e: str) -> str:
    return f"regexp_replace(coalesce({e}, ''), '^{_WS}+|{_WS}+$', '', 'g')"


def _title(e: str) -> str:
    return (
        f"array_to_string(list_transform(regexp_extract_all({e}, '(\\p{{L}}+|\\P{{L}}+)', 1), "
        f"lambda x: CASE WHEN regexp_matches(x, '^\\p{{L}}') THEN upper(x[1]) || lower(x[2:]) ELSE x END), '')"
    )


def _number_text(e: str) -> str:
    s = _clean(e)
    n = (
        f"(CASE WHEN strpos({s}, ',') > 0 AND strpos({s}, '.') > 0 THEN "
        f"CASE WHEN strpos({s}, ',') < strpos({s}, '.') THEN replace({s}, ',', '') "
        f"ELSE replace(replace({s}, '.', ''), ',', '.') END "
        f"WHEN strpos({s}, ',') > 0 THEN replace({s}, ',', '.') ELSE {s} END)"
    )
    return f"(CASE WHEN {s} = '' THEN '0' WHEN regexp_full_match({n}, '{_PLAIN}') THEN {n} END)"


def _decimal(e: str, p: int, s: int) -> str:
    return f"coalesce(try_cast({_number_text(e)} AS DECIMAL({p},{s})), 0::DECIMAL({p},{s}))"


def _whole(e: str) -> str:
    t = _number_text(e)
    return (
        f"coalesce(try_cast(CASE WHEN regexp_matches({t}, '^[+-]?[0-9]') "
        f"THEN regexp_extract({t}, '^([+-]?[0-9]*)', 1) END AS INTEGER), 0)"
    )


def _units(q: str) -> str:
    return f"(CASE WHEN coalesce({q}, 0) = 0 THEN 1 ELSE trunc({q})::BIGINT END)"


# Kept, typed upload lines; the sales table keeps a line unless a later upload
# (by uploaded_at, then upload_id) of its restaurant has a kept line with the
# same non-blank ticket.
SALES_CTE = f"""
cleaned AS (
  SELECT l.line_id AS id, l.restaurant_id, r.company_id, l.upload_id, l.uploaded_at AS created_at,
         {_clean('l.order_ref')} AS order_ref, {_clean('l.date_open')} AS date_open,
         {_clean('l.date_close')} AS date_close, {_clean('l.payment_method')} AS payment_method,
         {_title(_clean('l.product_name'))} AS product_name,
         l.quantity AS q_raw, l.diners AS d_raw, l.price_with_tax AS p_raw, l.total_tip AS t_raw
  FROM pos_export_lines l LEFT JOIN restaurants r ON r.id = l.restaurant_id
),
typed AS (
  SELECT id, restaurant_id, company_id, upload_id, order_ref, date_open, date_close, payment_method, product_name,
         {_decimal('q_raw', 10, 2)} AS quantity, {_whole('d_raw')} AS diners,
         {_decimal('p_raw', 12, 2)} AS price_with_tax, {_decimal('t_raw', 12, 2)} AS total_tip, created_at
  FROM cleaned WHERE product_name <> '' AND strpos(product_name, '===') = 0
),
sales AS (
  SELECT t.* FROM typed t
  WHERE t.order_ref = '' OR NOT EXISTS (
    SELECT 1 FROM typed u
    WHERE u.restaurant_id = t.restaurant_id AND u.order_ref = t.order_ref
      AND (u.created_at > t.created_at OR (u.created_at = t.created_at AND u.upload_id > t.upload_id)))
)"""

MAPPED_CTE = f"""{SALES_CTE},
mapped AS (
  SELECT s.id, s.company_id, s.restaurant_id, s.order_ref, s.date_open, s.product_name,
         CASE WHEN coalesce(m.alternative_name, '') <> '' THEN m.alternative_name ELSE s.product_name END AS name,
         CASE WHEN coalesce(m.category_name, '') <> '' THEN m.category_name ELSE 'Uncategorized' END AS category,
         s.quantity, s.diners, s.price_with_tax
  FROM sales s LEFT JOIN pos_product_mappings m ON m.company_id = s.company_id AND m.product_name = s.product_name
  WHERE NOT coalesce(m.is_ignored, false)
)"""

_D = "regexp_replace(date_open, ' +', ' ', 'g')"
TIMED_CTE = f"""{MAPPED_CTE},
spaced AS (SELECT *, {_D} AS d FROM mapped),
parsed AS (
  SELECT *, CASE WHEN regexp_full_match(d, '{_LAYOUT}')
                  AND regexp_extract(d, ' ([0-9]{{1,2}}):', 1)::INT < 24
                  AND regexp_extract(d, ':([0-9]{{1,2}})', 1)::INT < 60
                  AND coalesce(try_cast(regexp_extract(d, ':[0-9]{{1,2}}:([0-9]{{1,2}})$', 1) AS INT), 0) < 60
             THEN try_cast(regexp_replace(d, '^([0-9]{{1,2}})/([0-9]{{1,2}})/([0-9]{{4}})', '\\3-\\2-\\1')
                           AS TIMESTAMP) END AS opened_at
  FROM spaced
),
timed AS (
  SELECT * EXCLUDE (d), isodow(opened_at) - 1 AS weekday, hour(opened_at) AS hour
  FROM parsed WHERE opened_at IS NOT NULL
)"""

POS_INGEST = f"""WITH {SALES_CTE}
SELECT id, restaurant_id, company_id, upload_id, order_ref, date_open, date_close, payment_method, product_name,
       quantity, diners, price_with_tax, total_tip, created_at
FROM sales"""

POS_CLEAN_LINES = f"""WITH {SALES_CTE}
SELECT id AS line_id, upload_id, restaurant_id, company_id, order_ref, date_open, date_close, payment_method,
       product_name
FROM cleaned WHERE product_name <> '' AND strpos(product_name, '===') = 0"""

POS_NORMALIZE_AMOUNTS = f"""SELECT line_id, {_decimal('quantity', 10, 2)} AS quantity, {_whole('diners')} AS diners,
       {_decimal('price_with_tax', 12, 2)} AS price_with_tax, {_decimal('total_tip', 12, 2)} AS total_tip
FROM pos_export_lines"""

POS_PARSE_TIMES = f"""WITH {SALES_CTE},
mapped AS (SELECT * FROM sales),
spaced AS (SELECT *, {_D} AS d FROM mapped),
parsed AS (
  SELECT *, CASE WHEN regexp_full_match(d, '{_LAYOUT}')
                  AND regexp_extract(d, ' ([0-9]{{1,2}}):', 1)::INT < 24
                  AND regexp_extract(d, ':([0-9]{{1,2}})', 1)::INT < 60
                  AND coalesce(try_cast(regexp_extract(d, ':[0-9]{{1,2}}:([0-9]{{1,2}})$', 1) AS INT), 0) < 60
             THEN try_cast(regexp_replace(d, '^([0-9]{{1,2}})/([0-9]{{1,2}})/([0-9]{{4}})', '\\3-\\2-\\1')
                           AS TIMESTAMP) END AS opened_at
  FROM spaced
)
SELECT id, company_id, restaurant_id, opened_at, isodow(opened_at) - 1 AS weekday, hour(opened_at) AS hour
FROM parsed WHERE opened_at IS NOT NULL"""

POS_UPLOAD_SUMMARY = f"""WITH {SALES_CTE},
heads AS (
  SELECT upload_id, max(restaurant_id) AS restaurant_id, max(source_file) AS source_file,
         max(uploaded_at) AS uploaded_at, max(uploaded_by) AS uploaded_by, count(*) AS lines
  FROM pos_export_lines GROUP BY upload_id
),
k AS (SELECT * FROM cleaned WHERE product_name <> '' AND strpos(product_name, '===') = 0),
per_upload AS (
  SELECT upload_id, count(*) AS imported, count(DISTINCT CASE WHEN order_ref <> '' THEN order_ref END) AS tickets
  FROM k GROUP BY upload_id
),
tickets AS (SELECT DISTINCT restaurant_id, upload_id, created_at, order_ref FROM k WHERE order_ref <> ''),
replaced AS (
  SELECT t.upload_id, count(*) AS replaced_lines
  FROM tickets t JOIN k p ON p.restaurant_id = t.restaurant_id AND p.order_ref = t.order_ref
  WHERE (p.created_at < t.created_at OR (p.created_at = t.created_at AND p.upload_id < t.upload_id))
    AND NOT EXISTS (
      SELECT 1 FROM tickets b
      WHERE b.restaurant_id = t.restaurant_id AND b.order_ref = t.order_ref
        AND (b.created_at > p.created_at OR (b.created_at = p.created_at AND b.upload_id > p.upload_id))
        AND (b.created_at < t.created_at OR (b.created_at = t.created_at AND b.upload_id < t.upload_id)))
  GROUP BY t.upload_id
)
SELECT h.upload_id, h.restaurant_id, h.source_file, h.uploaded_at, h.uploaded_by, h.lines,
       coalesce(u.imported, 0) AS imported, h.lines - coalesce(u.imported, 0) AS skipped,
       coalesce(u.tickets, 0) AS tickets, coalesce(r.replaced_lines, 0) AS replaced_lines
FROM heads h LEFT JOIN per_upload u USING (upload_id) LEFT JOIN replaced r USING (upload_id)"""

APPLY_PRODUCT_MAPPING = f"""WITH {MAPPED_CTE}
SELECT id, company_id, restaurant_id, order_ref, date_open, product_name, name, category, quantity, diners,
       price_with_tax
FROM mapped"""

MAPPING_WORKLIST = f"""WITH {SALES_CTE},
names AS (SELECT DISTINCT company_id, product_name FROM sales WHERE product_name <> '')
SELECT n.company_id, n.product_name,
       m.alternative_name,
       CASE WHEN m.id IS NULL THEN 'Uncategorized' ELSE m.category_name END AS category_name,
       coalesce(m.is_ignored, false) AS is_ignored
FROM names n LEFT JOIN pos_product_mappings m ON m.company_id = n.company_id AND m.product_name = n.product_name"""

_MIX_BODY = f"""
mix AS (
  SELECT company_id, name, arg_min(category, id) AS category, sum({_units('quantity')}) AS qty,
         sum(price_with_tax) AS revenue, min(id) AS first_id
  FROM mapped GROUP BY company_id, name
),
mixp AS (
  SELECT *, CASE WHEN sum(revenue) OVER (PARTITION BY company_id) > 0
                 THEN 100 * revenue::DOUBLE / (sum(revenue) OVER (PARTITION BY company_id))::DOUBLE
                 ELSE 0 END AS pct_revenue
  FROM mix
),
quad AS (
  SELECT *, CASE
      WHEN revenue * count(*) OVER w >= sum(revenue) OVER w AND qty * count(*) OVER w >= sum(qty) OVER w THEN 'Star'
      WHEN qty * count(*) OVER w >= sum(qty) OVER w THEN 'Workhorse'
      WHEN revenue * count(*) OVER w >= sum(revenue) OVER w THEN 'Puzzle'
      ELSE 'Underperformer' END AS classification
  FROM mixp WINDOW w AS (PARTITION BY company_id)
)"""

PRODUCT_MIX = f"""WITH {MAPPED_CTE},{_MIX_BODY}
SELECT company_id, name, category, qty, revenue, pct_revenue FROM mixp"""

CATEGORY_MIX = f"""WITH {MAPPED_CTE}
SELECT company_id, category, sum({_units('quantity')}) AS qty, sum(price_with_tax) AS revenue
FROM mapped GROUP BY company_id, category"""

MENU_QUADRANTS = f"""WITH {MAPPED_CTE},{_MIX_BODY}
SELECT company_id, name, category, qty, revenue, pct_revenue, classification FROM quad"""

QUADRANT_SUMMARY = f"""WITH {MAPPED_CTE},{_MIX_BODY},
groups AS (
  SELECT company_id, classification, sum(revenue) AS revenue, sum(qty) AS qty, count(*) AS products
  FROM quad GROUP BY company_id, classification
  UNION ALL
  SELECT company_id, NULL, sum(revenue), sum(qty), count(*) FROM quad GROUP BY company_id
),
shares AS (
  SELECT company_id,
         CASE WHEN sum(revenue) > 0
              THEN round(100 * coalesce(sum(revenue) FILTER (WHERE classification = 'Star'), 0) / sum(revenue))
              ELSE 0 END::INT AS golden_share
  FROM quad GROUP BY company_id
)
SELECT g.company_id, g.classification, g.revenue, g.qty, g.products, s.golden_share
FROM groups g JOIN shares s USING (company_id)"""

QUADRANT_CATEGORY_REVENUE = f"""WITH {MAPPED_CTE},{_MIX_BODY}
SELECT company_id, classification, category, sum(revenue) AS revenue
FROM quad GROUP BY company_id, classification, category"""

PRODUCT_RANKING = f"""WITH {MAPPED_CTE},{_MIX_BODY}
SELECT company_id, name, classification, revenue,
       row_number() OVER (PARTITION BY company_id ORDER BY revenue DESC, first_id) AS rank,
       row_number() OVER (PARTITION BY company_id, classification ORDER BY revenue DESC, first_id) AS class_rank
FROM quad"""

MENU_ENGINEERING_REPORT = f"""WITH {MAPPED_CTE},
mix AS (
  SELECT company_id, restaurant_id, name, arg_min(category, id) AS category, sum({_units('quantity')}) AS qty,
         sum(price_with_tax) AS revenue
  FROM mapped GROUP BY company_id, restaurant_id, name
)
SELECT company_id, restaurant_id, name, category, qty, revenue,
       CASE WHEN sum(revenue) OVER w > 0 THEN 100 * revenue::DOUBLE / (sum(revenue) OVER w)::DOUBLE ELSE 0 END
         AS pct_revenue,
       CASE
         WHEN revenue * count(*) OVER w >= sum(revenue) OVER w AND qty * count(*) OVER w >= sum(qty) OVER w THEN 'Star'
         WHEN qty * count(*) OVER w >= sum(qty) OVER w THEN 'Workhorse'
         WHEN revenue * count(*) OVER w >= sum(revenue) OVER w THEN 'Puzzle'
         ELSE 'Underperformer' END AS classification
FROM mix WINDOW w AS (PARTITION BY restaurant_id)"""
