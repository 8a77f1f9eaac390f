"""Declared schemas of the stored tables.

Tables are always read with these schemas, never inferred, so a file with a
drifting type fails loudly instead of silently changing a report.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields):
    return StructType([StructField(n, t, True) for n, t in fields])


COMPANIES = _schema(("id", LongType()), ("name", StringType()), ("domain", StringType()), ("is_active", BooleanType()))

PRODUCTION_PLANTS = _schema(
    ("id", LongType()), ("name", StringType()), ("company_id", LongType()), ("is_active", BooleanType())
)

RESTAURANTS = _schema(
    ("id", LongType()),
    ("name", StringType()),
    ("location", StringType()),
    ("is_active", BooleanType()),
    ("company_id", LongType()),
    ("production_plant_id", LongType()),
)

APP_USERS = _schema(
    ("id", LongType()),
    ("username", StringType()),
    ("role", StringType()),
    ("subrole", StringType()),
    ("company_id", LongType()),
    ("restaurant_id", LongType()),
    ("production_plant_id", LongType()),
)

PRODUCT_GROUPS = _schema(("id", LongType()), ("name", StringType()), ("company_id", LongType()))

PRODUCTS = _schema(
    ("id", LongType()),
    ("name", StringType()),
    ("sku", StringType()),
    ("unit_measure", StringType()),
    ("is_active", BooleanType()),
    ("group_id", LongType()),
    ("company_id", LongType()),
)

POS_PRODUCT_MAPPINGS = _schema(
    ("id", LongType()),
    ("company_id", LongType()),
    ("product_name", StringType()),
    ("category_name", StringType()),
    ("is_ignored", BooleanType()),
    ("alternative_name", StringType()),
    ("created_at", TimestampNTZType()),
)

NPS_QUESTIONS = _schema(
    ("id", LongType()),
    ("company_id", LongType()),
    ("question_text", StringType()),
    ("question_type", StringType()),
    ("is_active", BooleanType()),
    ("display_order", IntegerType()),
)

# The nine text fields of a till export line, in file order.
POS_TEXT_FIELDS = (
    "order_ref",
    "date_open",
    "date_close",
    "payment_method",
    "product_name",
    "quantity",
    "diners",
    "price_with_tax",
    "total_tip",
)

POS_EXPORT_LINES = _schema(
    ("line_id", LongType()),
    ("upload_id", LongType()),
    ("restaurant_id", LongType()),
    ("source_file", StringType()),
    ("uploaded_at", TimestampNTZType()),
    ("uploaded_by", LongType()),
    ("line_no", IntegerType()),
    *[(f, StringType()) for f in POS_TEXT_FIELDS],
)

NPS_ANSWER = StructType(
    [
        StructField("id", LongType(), True),
        StructField("question_id", LongType(), True),
        StructField("answer_text", StringType(), True),
    ]
)

NPS_RESPONSES = _schema(
    ("id", LongType()),
    ("restaurant_id", LongType()),
    ("receipt_ref", StringType()),
    ("created_at", TimestampNTZType()),
    ("answers", ArrayType(NPS_ANSWER, True)),
)

REQUISITIONS = _schema(
    ("id", LongType()),
    ("restaurant_id", LongType()),
    ("order_date", DateType()),
    ("delivery_date", DateType()),
    ("status", StringType()),
    ("restaurant_notes", StringType()),
    ("production_notes", StringType()),
    ("receiving_notes", StringType()),
    ("created_at", TimestampNTZType()),
    ("updated_at", TimestampNTZType()),
    ("submitted_by_id", LongType()),
    ("shipped_by_id", LongType()),
    ("received_by_id", LongType()),
)

REQUISITION_ITEMS = _schema(
    ("id", LongType()),
    ("order_id", LongType()),
    ("product_id", LongType()),
    ("current_inventory", DecimalType(10, 2)),
    ("required_quantity", DecimalType(10, 2)),
    ("shipped_quantity", DecimalType(10, 2)),
    ("received_quantity", DecimalType(10, 2)),
    ("edited_by_id", LongType()),
)

# Tables the jobs produce.

POS_SALES = _schema(
    ("id", LongType()),
    ("restaurant_id", LongType()),
    ("company_id", LongType()),
    ("upload_id", LongType()),
    ("order_ref", StringType()),
    ("date_open", StringType()),
    ("date_close", StringType()),
    ("payment_method", StringType()),
    ("product_name", StringType()),
    ("quantity", DecimalType(10, 2)),
    ("diners", IntegerType()),
    ("price_with_tax", DecimalType(12, 2)),
    ("total_tip", DecimalType(12, 2)),
    ("created_at", TimestampNTZType()),
)

SYSTEM_SETTINGS = _schema(("company_id", LongType()), ("setting_key", StringType()), ("setting_value", StringType()))

AUDIT_LOGS = _schema(
    ("id", LongType()),
    ("user_id", LongType()),
    ("action", StringType()),
    ("entity_type", StringType()),
    ("entity_id", LongType()),
    ("details", StringType()),
    ("timestamp", TimestampNTZType()),
)

TABLES = {
    "companies": COMPANIES,
    "production_plants": PRODUCTION_PLANTS,
    "restaurants": RESTAURANTS,
    "app_users": APP_USERS,
    "product_groups": PRODUCT_GROUPS,
    "products": PRODUCTS,
    "pos_product_mappings": POS_PRODUCT_MAPPINGS,
    "nps_questions": NPS_QUESTIONS,
    "pos_export_lines": POS_EXPORT_LINES,
    "nps_responses": NPS_RESPONSES,
    "requisitions": REQUISITIONS,
    "requisition_items": REQUISITION_ITEMS,
    "pos_sales": POS_SALES,
    "system_settings": SYSTEM_SETTINGS,
    "audit_logs": AUDIT_LOGS,
}

# What a row belongs to: it can't exist without. A table stands after those it refers to.
OWNERS = {
    "companies": {},
    "production_plants": {"company_id": "companies"},
    "restaurants": {"company_id": "companies"},
    "app_users": {"company_id": "companies"},
    "product_groups": {"company_id": "companies"},
    "products": {"company_id": "companies"},
    "pos_product_mappings": {"company_id": "companies"},
    "nps_questions": {"company_id": "companies"},
    "system_settings": {"company_id": "companies"},
    "pos_export_lines": {"restaurant_id": "restaurants"},
    "pos_sales": {"restaurant_id": "restaurants"},
    "nps_responses": {"restaurant_id": "restaurants"},
    "requisitions": {"restaurant_id": "restaurants"},
    "requisition_items": {"order_id": "requisitions"},
    "audit_logs": {},
}

# Other references, which are emptied when what they name is removed.
REFERENCES = {
    "restaurants": {"production_plant_id": "production_plants"},
    "app_users": {"restaurant_id": "restaurants", "production_plant_id": "production_plants"},
    "products": {"group_id": "product_groups"},
    "pos_export_lines": {"uploaded_by": "app_users"},
    "requisitions": {"submitted_by_id": "app_users", "shipped_by_id": "app_users", "received_by_id": "app_users"},
    "requisition_items": {"product_id": "products", "edited_by_id": "app_users"},
    "audit_logs": {"user_id": "app_users"},
}
