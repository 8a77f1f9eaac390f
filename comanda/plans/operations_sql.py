"""Reference SQL (DuckDB dialect) for the ledger, master-data, catalog and audit views."""

from comanda.plans.sales_sql import SALES_CTE, _title

REQUISITION_SUMMARY = """SELECT r.id AS order_id, r.restaurant_id, r.order_date, r.status,
       (SELECT count(*) FROM requisition_items i WHERE i.order_id = r.id) AS total_items,
       r.delivery_date, us.username AS submitted_by, uh.username AS shipped_by, ur.username AS received_by,
       r.restaurant_notes
FROM requisitions r
LEFT JOIN app_users us ON us.id = r.submitted_by_id
LEFT JOIN app_users uh ON uh.id = r.shipped_by_id
LEFT JOIN app_users ur ON ur.id = r.received_by_id"""

ORDER_SHEET = """WITH pairs AS (
  SELECT restaurant_id, order_date, min(id) AS order_id FROM requisitions GROUP BY restaurant_id, order_date
),
orders AS (SELECT p.*, r.status, r.delivery_date FROM pairs p JOIN requisitions r ON r.id = p.order_id),
last_item AS (
  SELECT order_id, product_id, item.ci AS current_inventory, item.rq AS required_quantity, item.e AS edited_by_id
  FROM (
    SELECT order_id, product_id,
           arg_max({'ci': current_inventory, 'rq': required_quantity, 'e': edited_by_id}, id) AS item
    FROM requisition_items GROUP BY order_id, product_id
  )
)
SELECT o.restaurant_id, o.order_date, p.id AS product_id, p.sku, p.name AS product_name, p.group_id,
       i.current_inventory, i.required_quantity, u.username AS edited_by, o.status, o.delivery_date
FROM orders o
JOIN restaurants rs ON rs.id = o.restaurant_id
JOIN products p ON p.company_id = rs.company_id AND p.is_active
LEFT JOIN last_item i ON i.order_id = o.order_id AND i.product_id = p.id
LEFT JOIN app_users u ON u.id = i.edited_by_id"""

DRAFT_LINES_CLEAN = """WITH lines AS (
  SELECT i.id AS item_id, i.order_id, i.product_id, coalesce(i.current_inventory, 0) AS current_inventory,
         coalesce(i.required_quantity, 0) AS required_quantity
  FROM requisition_items i JOIN requisitions r ON r.id = i.order_id AND r.status = 'Draft'
)
SELECT *, current_inventory = 0 AS zero_stock,
       bool_or(current_inventory = 0) OVER (PARTITION BY order_id) AS any_zero_stock
FROM lines WHERE required_quantity > 0"""

RESTAURANT_DIRECTORY = """SELECT r.id, r.name, r.location, r.is_active, r.company_id, r.production_plant_id,
       p.name AS plant_name
FROM restaurants r LEFT JOIN production_plants p ON p.id = r.production_plant_id"""

EMPTY_DRAFTS = """SELECT r.id AS order_id, r.restaurant_id, r.order_date, 'no line with a positive requirement' AS reason
FROM requisitions r
WHERE r.status = 'Draft' AND NOT EXISTS (
  SELECT 1 FROM requisition_items i WHERE i.order_id = r.id AND coalesce(i.required_quantity, 0) > 0)"""

PENDING_REQUIREMENTS = """WITH needed AS (
  SELECT i.order_id, list({'item_id': i.id, 'sku': p.sku, 'product_name': p.name, 'unit_measure': p.unit_measure,
                           'required_quantity': i.required_quantity, 'current_inventory': i.current_inventory}
                          ORDER BY i.id) AS items
  FROM requisition_items i LEFT JOIN products p ON p.id = i.product_id
  WHERE i.required_quantity > 0 GROUP BY i.order_id
)
SELECT rs.production_plant_id AS plant_id, r.id AS order_id, r.restaurant_id, rs.name AS restaurant_name, r.order_date,
       r.restaurant_notes, u.username AS submitted_by, n.items
FROM requisitions r
JOIN restaurants rs ON rs.id = r.restaurant_id AND rs.production_plant_id IS NOT NULL
JOIN needed n ON n.order_id = r.id
LEFT JOIN app_users u ON u.id = r.submitted_by_id
WHERE r.status = 'Submitted'"""

SHIPMENTS_TO_RECEIVE = """SELECT r.id AS order_id, r.restaurant_id, r.order_date, r.production_notes, u.username AS shipped_by,
       coalesce((SELECT list({'item_id': i.id, 'product_id': i.product_id, 'sku': p.sku, 'product_name': p.name,
                              'shipped_quantity': coalesce(i.shipped_quantity, 0)} ORDER BY i.id)
                 FROM requisition_items i LEFT JOIN products p ON p.id = i.product_id WHERE i.order_id = r.id),
                []) AS items
FROM requisitions r LEFT JOIN app_users u ON u.id = r.shipped_by_id
WHERE r.status = 'Shipped'"""

REQUISITION_HISTORY = """SELECT r.id AS order_id, r.order_date, r.delivery_date, r.status, r.restaurant_id,
       coalesce(rs.name, 'Unknown') AS restaurant_name, rs.company_id, c.name AS company_name,
       us.username AS submitted_by, uh.username AS shipped_by, ur.username AS received_by,
       r.restaurant_notes, r.production_notes, r.receiving_notes,
       coalesce((SELECT list({'item_id': i.id, 'product_id': i.product_id, 'sku': p.sku, 'product_name': p.name,
                              'unit_measure': p.unit_measure, 'current_inventory': i.current_inventory,
                              'required_quantity': i.required_quantity,
                              'shipped_quantity': coalesce(i.shipped_quantity, 0),
                              'received_quantity': coalesce(i.received_quantity, 0)} ORDER BY i.id)
                 FROM requisition_items i LEFT JOIN products p ON p.id = i.product_id WHERE i.order_id = r.id),
                []) AS items
FROM requisitions r
LEFT JOIN restaurants rs ON rs.id = r.restaurant_id
LEFT JOIN companies c ON c.id = rs.company_id
LEFT JOIN app_users us ON us.id = r.submitted_by_id
LEFT JOIN app_users uh ON uh.id = r.shipped_by_id
LEFT JOIN app_users ur ON ur.id = r.received_by_id"""

PLANT_RESTAURANT_COUNTS = """SELECT p.id, p.name, p.company_id, p.is_active,
       (SELECT count(*) FROM restaurants r WHERE r.production_plant_id = p.id) AS restaurant_count
FROM production_plants p"""

COMPANY_OVERVIEW = """SELECT c.id, c.name, c.domain, c.is_active,
       (SELECT count(*) FROM restaurants r WHERE r.company_id = c.id) AS restaurant_count,
       (SELECT count(*) FROM app_users u WHERE u.company_id = c.id) AS user_count,
       coalesce((SELECT list(u.username ORDER BY u.id) FROM app_users u
                 WHERE u.company_id = c.id AND u.role = 'CompanyAdmin'), []::VARCHAR[]) AS admins
FROM companies c"""

ORG_DIRECTORY = """SELECT u.id, u.username, u.role, u.subrole, c.name AS company_name, r.name AS restaurant_name,
       p.name AS plant_name
FROM app_users u
LEFT JOIN companies c ON c.id = u.company_id
LEFT JOIN restaurants r ON r.id = u.restaurant_id
LEFT JOIN production_plants p ON p.id = u.production_plant_id"""

SCOPE_ROWS = """SELECT DISTINCT u.id AS user_id, r.id AS restaurant_id
FROM app_users u JOIN restaurants r ON
     ((u.role = 'CompanyAdmin' OR (u.role = 'Business User' AND u.restaurant_id IS NULL))
       AND r.company_id = u.company_id)
  OR (u.role IN ('Business User', 'Restaurant') AND r.id = u.restaurant_id)
  OR (u.role = 'Production Plant' AND r.production_plant_id = u.production_plant_id)"""

MASTER_DATA_VIOLATIONS = """SELECT 'company' AS entity, c.id, 'duplicate_domain' AS rule FROM companies c
WHERE EXISTS (SELECT 1 FROM companies d WHERE d.id <> c.id
              AND lower(trim(d.domain)) = lower(trim(c.domain)))
UNION
SELECT 'restaurant', r.id, 'plant_of_other_company' FROM restaurants r
JOIN production_plants p ON p.id = r.production_plant_id WHERE p.company_id <> r.company_id
UNION
SELECT 'user', u.id, 'restaurant_of_other_company' FROM app_users u
JOIN restaurants r ON r.id = u.restaurant_id WHERE r.company_id IS DISTINCT FROM u.company_id
UNION
SELECT 'user', u.id, 'plant_of_other_company' FROM app_users u
JOIN production_plants p ON p.id = u.production_plant_id WHERE p.company_id IS DISTINCT FROM u.company_id
UNION
SELECT 'user', id, 'missing_restaurant' FROM app_users WHERE role = 'Restaurant' AND restaurant_id IS NULL
UNION
SELECT 'user', id, 'missing_plant' FROM app_users WHERE role = 'Production Plant' AND production_plant_id IS NULL
UNION
SELECT 'user', id, 'bad_role' FROM app_users WHERE company_id IS NOT NULL
  AND role NOT IN ('CompanyAdmin', 'Restaurant', 'Production Plant', 'Business User')
UNION
SELECT 'user', u.id, 'duplicate_username' FROM app_users u WHERE u.company_id IS NOT NULL AND EXISTS (
  SELECT 1 FROM app_users v WHERE v.id <> u.id AND v.company_id = u.company_id AND v.username = u.username)
UNION
SELECT 'product', p.id, 'duplicate_sku' FROM products p WHERE EXISTS (
  SELECT 1 FROM products q WHERE q.id <> p.id AND q.company_id = p.company_id AND q.sku = p.sku)"""

ACTIVE_CATALOG = """SELECT p.id, p.company_id, p.sku, p.name, p.unit_measure, p.group_id, g.name AS group_name
FROM products p LEFT JOIN product_groups g ON g.id = p.group_id
WHERE p.is_active"""

_UPLOAD_AUDIT = f"""{SALES_CTE},
k AS (SELECT upload_id, count(*) AS imported FROM cleaned
      WHERE product_name <> '' AND strpos(product_name, '===') = 0 GROUP BY upload_id),
heads AS (
  SELECT upload_id, max(restaurant_id) AS restaurant_id, max(uploaded_by) AS uploaded_by,
         max(uploaded_at) AS uploaded_at
  FROM pos_export_lines GROUP BY upload_id
),
audit AS (
  SELECT h.upload_id AS id, h.uploaded_by AS user_id, 'Upload Sales CSV' AS action, 'POSSale' AS entity_type,
         NULL::BIGINT AS entity_id,
         'Imported ' || coalesce(k.imported, 0) || ' sales records for restaurant ' || h.restaurant_id
           || '. Replaced overlapping order references.' AS details,
         h.uploaded_at AS timestamp
  FROM heads h LEFT JOIN k USING (upload_id)
)"""

AUDIT_APPEND = f"WITH {_UPLOAD_AUDIT}\nSELECT * FROM audit"

AUDIT_RECENT = f"""WITH {_UPLOAD_AUDIT},
named AS (
  SELECT a.*, coalesce(u.username, 'system') AS "user", u.company_id AS tenant
  FROM audit a LEFT JOIN app_users u ON u.id = a.user_id
),
per_tenant AS (
  SELECT tenant AS scope_company_id, row_number() OVER (PARTITION BY tenant ORDER BY timestamp DESC, id DESC) AS rank,
         id, "user", action, entity_type, entity_id, details, timestamp
  FROM named WHERE tenant IS NOT NULL
),
overall AS (
  SELECT NULL::BIGINT AS scope_company_id, row_number() OVER (ORDER BY timestamp DESC, id DESC) AS rank,
         id, "user", action, entity_type, entity_id, details, timestamp
  FROM named
)
SELECT * FROM per_tenant WHERE rank <= 200
UNION ALL
SELECT * FROM overall WHERE rank <= 500"""

_PLAIN = r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)"
_WS = r"[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]"


def _strip(e: str) -> str:
    return f"regexp_replace({e}, '^{_WS}+|{_WS}+$', '', 'g')"


def _plain(e: str, default: str) -> str:
    return f"(CASE WHEN regexp_full_match({_strip(e)}, '{_PLAIN}') THEN {_strip(e)}::DOUBLE ELSE {default} END)"


POS_CLEAN_UNIT_PRICED = f"""SELECT line_id, restaurant_id AS branch, order_ref,
       CASE WHEN product_name IS NULL THEN NULL ELSE {_title(_strip('product_name'))} END AS name,
       {_plain('quantity', '1.0')} AS quantity, {_plain('diners', '1.0')} AS diners,
       {_plain('quantity', '1.0')} * {_plain('price_with_tax', '0.0')} AS revenue
FROM pos_export_lines WHERE product_name IS NULL OR strpos(product_name, '===') = 0"""

ABC_BY_RANK = f"""WITH lines AS ({POS_CLEAN_UNIT_PRICED}),
scoped AS (
  SELECT 'total' AS scope, name, revenue FROM lines WHERE name IS NOT NULL
  UNION ALL
  SELECT branch::VARCHAR, name, revenue FROM lines WHERE name IS NOT NULL
),
sums AS (SELECT scope, name, sum(revenue) AS revenue FROM scoped GROUP BY scope, name),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY scope ORDER BY revenue DESC, name) AS rank,
         count(*) OVER (PARTITION BY scope) AS n
  FROM sums
),
classed AS (
  SELECT *, CASE WHEN rank <= floor(0.2 * n) THEN 'A' WHEN rank <= floor(0.5 * n) THEN 'B' ELSE 'C' END AS abc
  FROM ranked
),
positions AS (
  SELECT *, row_number() OVER (PARTITION BY scope, abc ORDER BY rank) AS first_pos,
         row_number() OVER (PARTITION BY scope, abc ORDER BY rank DESC) AS last_pos
  FROM classed
)
SELECT scope, name, rank, revenue, abc,
       CASE WHEN abc = 'C' THEN last_pos <= 5 ELSE first_pos <= 5 END AS shortlisted
FROM positions"""

