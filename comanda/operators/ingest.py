"""Till export ingestion: cleaning, number parsing and ticket replacement.

A till upload is a file of lines for one restaurant. Uploading a file again
(a correction) replaces every stored line of each ticket the new file carries.
Applied in upload order ``(uploaded_at, upload_id)``, that rule means: a kept
line survives unless a later upload of its restaurant keeps a line with the
same non-blank ticket number. Blank ticket numbers never replace anything.
That closed form lets the whole replay run as one windowed pass instead of one
delete per upload.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comanda.functions.joins import bounded
from comanda.functions.numbers import locale_decimal, locale_number_text, locale_whole, plain_double
from comanda.functions.text import clean_text, has_text, is_separator, strip_text, title_case
from comanda.functions.times import parse_open_time

_TEXT_OUT = ("order_ref", "date_open", "date_close", "payment_method", "product_name")

SALES_COLUMNS = (
    "id",
    "restaurant_id",
    "company_id",
    "upload_id",
    "order_ref",
    "date_open",
    "date_close",
    "payment_method",
    "product_name",
    "quantity",
    "diners",
    "price_with_tax",
    "total_tip",
    "created_at",
)


def with_company(df: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Attach each row's tenant from its restaurant (``restaurant_id`` -> ``company_id``)."""
    dim = restaurants.select(F.col("id").alias("restaurant_id"), "company_id")
    return df.join(bounded(dim), "restaurant_id", "left")


def cleaned_text_columns(raw: DataFrame) -> DataFrame:
    """Trim every text field (NULL -> '') and title-case the product name."""
    cols = {c: clean_text(F.col(c)) for c in _TEXT_OUT}
    cols["product_name"] = title_case(cols["product_name"])
    return raw.withColumns(cols)


def kept(df: DataFrame) -> DataFrame:
    """Lines whose cleaned product is non-empty and not a '===' separator row."""
    return df.where((F.col("product_name") != "") & ~is_separator(F.col("product_name")))


def pos_clean_lines(raw: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Cleaned, kept till lines renamed to the sales schema, with their tenant.

    Every raw line counts, including lines a later upload replaces.
    """
    out = kept(cleaned_text_columns(raw))
    return with_company(out, restaurants).select(
        "line_id", "upload_id", "restaurant_id", "company_id", *_TEXT_OUT
    )


def normalized_amounts(raw: DataFrame) -> DataFrame:
    """Add the four typed numbers: quantity, diners, price_with_tax, total_tip."""
    return raw.withColumns(
        {
            "quantity": locale_decimal(F.col("quantity"), 10, 2),
            "diners": locale_whole(F.col("diners")),
            "price_with_tax": locale_decimal(F.col("price_with_tax"), 12, 2),
            "total_tip": locale_decimal(F.col("total_tip"), 12, 2),
        }
    )


def pos_normalize_amounts(raw: DataFrame) -> DataFrame:
    """One row per raw line with its numbers parsed; unreadable values are 0."""
    return normalized_amounts(raw).select("line_id", "quantity", "diners", "price_with_tax", "total_tip")


def _kept_raw(raw: DataFrame) -> DataFrame:
    """Raw lines that ingestion keeps, with the few fields ticket replacement needs.

    Title-casing never changes whether a name is empty or holds '===', so the
    keep test only trims; the costly per-line cleaning runs later, after the
    replacement shuffle has spread the lines over all partitions.
    """
    name = F.col("product_name")
    return raw.where(has_text(name) & ~is_separator(name)).select(
        F.col("line_id").alias("id"),
        "restaurant_id",
        "upload_id",
        clean_text(F.col("order_ref")).alias("order_ref"),
        F.col("uploaded_at").alias("created_at"),
        *[c for c in ("date_open", "date_close", "payment_method", "product_name", "quantity", "diners",
                      "price_with_tax", "total_tip")],
    )


def _typed(lines: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Finish kept lines: clean text, title-case the product, parse numbers, attach the tenant."""
    text = {c: clean_text(F.col(c)) for c in ("date_open", "date_close", "payment_method")}
    text["product_name"] = title_case(clean_text(F.col("product_name")))
    out = normalized_amounts(lines.withColumns(text))
    return with_company(out, restaurants).select(*SALES_COLUMNS)


def upload_lines(raw: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Kept, cleaned and typed lines of every upload, before any replacement."""
    return _typed(_kept_raw(raw), restaurants)


def surviving_lines(lines: DataFrame) -> DataFrame:
    """Apply ticket replacement to upload lines (``id``, ``restaurant_id``,
    ``upload_id``, ``order_ref``, ``created_at`` = upload time).

    Each non-blank ticket ``(restaurant_id, order_ref)`` keeps only the lines of
    its latest upload. The latest upload per ticket is a partially aggregated
    ``max`` (one row per ticket leaves each map task), joined back on the
    ticket; a ticket holding a large share of all lines stays a plain join
    key that adaptive execution splits across tasks. Blank-ref lines never
    replace or get replaced, so they bypass the join.
    """
    order = F.struct(F.col("created_at").alias("at"), F.col("upload_id").alias("upload"))
    ticketed = lines.where(F.col("order_ref") != "")
    # One row per ticket, built into the hash side of a shuffled join: the lines
    # are redistributed by ticket (the cleaning after this runs on every
    # partition) and never broadcast, since tickets grow with the sales.
    latest = ticketed.groupBy("restaurant_id", "order_ref").agg(F.max(order).alias("_latest")).hint("shuffle_hash")
    kept_ticketed = (
        ticketed.join(latest, ["restaurant_id", "order_ref"])
        .where(order == F.col("_latest"))
        .drop("_latest")
    )
    return kept_ticketed.unionByName(lines.where(F.col("order_ref") == ""))


def pos_ingest(raw: DataFrame, restaurants: DataFrame) -> DataFrame:
    """The cleaned sales table: every surviving line of every upload.

    Ticket replacement shuffles the raw kept lines once by ticket; cleaning,
    typing and the tenant lookup (a broadcast join) run after it, spread over
    the shuffle's partitions.
    """
    return _typed(surviving_lines(_kept_raw(raw)), restaurants)


def replace_tickets(snapshot: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch of cleaned lines into a sales snapshot.

    Within the batch each non-blank ticket keeps its latest upload only; every
    snapshot line of a ticket the batch carries is removed; blank-ref lines are
    never removed. Applying the same batch twice gives the same tickets.
    """
    # The tickets come from the batch itself: taken from the joined lines, they would bind Spark to that join's
    # partitioning, so that it could not split a ticket that many lines share.
    tickets = batch.where(F.col("order_ref") != "").select("restaurant_id", "order_ref").distinct()
    kept_snapshot = snapshot.join(tickets, ["restaurant_id", "order_ref"], "left_anti")
    return kept_snapshot.select(*SALES_COLUMNS).unionByName(surviving_lines(batch).select(*SALES_COLUMNS))


def merge_uploads(current: DataFrame, fresh: DataFrame) -> DataFrame:
    """The current sales after more uploads, given as cleaned lines that the current sales don't hold yet.

    The current sales hold each ticket's latest upload, so comparing with that is enough: the result is the same
    whatever the order in which uploads arrive.
    """
    return surviving_lines(current.unionByName(fresh)).select(*SALES_COLUMNS)


def unseen_lines(current: DataFrame, lines: DataFrame) -> DataFrame:
    """``lines`` without repetitions and without those that ``current`` holds."""
    return lines.select(*SALES_COLUMNS).dropDuplicates(["id"]).join(current.select("id"), "id", "left_anti").select(*SALES_COLUMNS)


def upload_summary(raw: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Per upload: lines read, imported, skipped, tickets carried and stored lines replaced.

    The stored lines of a ticket just before an upload are those of the most
    recent earlier upload that carried the ticket, so ``replaced_lines`` is a
    ``lag`` over the ticket's uploads, computed on per-ticket counts.
    """
    # The upload's own fields repeat on each of its lines; a value missing on
    # some lines is taken from the others (max skips NULLs and is deterministic).
    heads = raw.groupBy("upload_id").agg(
        F.max("restaurant_id").alias("restaurant_id"),
        F.max("source_file").alias("source_file"),
        F.max("uploaded_at").alias("uploaded_at"),
        F.max("uploaded_by").alias("uploaded_by"),
        F.count(F.lit(1)).alias("lines"),
    )
    lines = _kept_raw(raw).select(
        "upload_id", "restaurant_id", F.col("created_at").alias("uploaded_at"), "order_ref"
    )
    imported = lines.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("imported"),
        F.count_distinct(F.when(F.col("order_ref") != "", F.col("order_ref"))).alias("tickets"),
    )
    per_ticket = (
        lines.where(F.col("order_ref") != "")
        .groupBy("restaurant_id", "order_ref", "uploaded_at", "upload_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    w = Window.partitionBy("restaurant_id", "order_ref").orderBy("uploaded_at", "upload_id")
    replaced = (
        per_ticket.withColumn("prev", F.lag("n").over(w))
        .groupBy("upload_id")
        .agg(F.sum(F.coalesce("prev", F.lit(0))).cast("long").alias("replaced_lines"))
    )
    return (
        heads.join(imported, "upload_id", "left")
        .join(replaced, "upload_id", "left")
        .select(
            "upload_id",
            "restaurant_id",
            "source_file",
            "uploaded_at",
            "uploaded_by",
            "lines",
            F.coalesce("imported", F.lit(0)).cast("long").alias("imported"),
            (F.col("lines") - F.coalesce("imported", F.lit(0))).cast("long").alias("skipped"),
            F.coalesce("tickets", F.lit(0)).cast("long").alias("tickets"),
            F.coalesce("replaced_lines", F.lit(0)).cast("long").alias("replaced_lines"),
        )
    )


def unit_priced_lines(raw: DataFrame, branch_col: str = "restaurant_id") -> DataFrame:
    """Second cleaning profile, for exports that carry unit prices.

    Separator rows go (NULL names stay, as NULL); names are trimmed and
    title-cased; a number parses only as a plain decimal, with price 0 and
    quantity and diners 1 as fall-backs; revenue = quantity x price.
    """
    name = title_case(strip_text(F.col("product_name")))
    q = plain_double(F.col("quantity"), 1.0)
    return raw.where(F.col("product_name").isNull() | ~is_separator(F.col("product_name"))).select(
        "line_id",
        F.col(branch_col).cast("long").alias("branch"),
        "order_ref",
        name.alias("name"),
        q.alias("quantity"),
        plain_double(F.col("diners"), 1.0).alias("diners"),
        (q * plain_double(F.col("price_with_tax"), 0.0)).alias("revenue"),
    )


def quarantined_lines(raw: DataFrame) -> DataFrame:
    """One row for each issue of a raw till line: what ingestion drops, counts as 0 or can't place in time.

    ``value`` is the text as the file has it. A line without a product or of a separator has that issue only. Blank
    amounts are no issue, as tills leave them out.
    """
    name, text = clean_text(F.col("product_name")), lambda column: F.col(column)
    issue = lambda kind, column, found: F.when(found, F.struct(F.lit(kind).alias("issue"), text(column).alias("value")))
    unread = lambda column, kind: has_text(text(column)) & locale_number_text(text(column)).try_cast(kind).isNull()
    dropped = (name == "") | is_separator(name)
    issues = F.array(
        issue("blank_product", "product_name", name == ""),
        issue("separator", "product_name", is_separator(name)),
        issue("unreadable_time", "date_open", ~dropped & parse_open_time(clean_text(text("date_open"))).isNull()),
        issue("unreadable_quantity", "quantity", ~dropped & unread("quantity", "decimal(10,2)")),
        issue("unreadable_diners", "diners", ~dropped & unread("diners", "double")),
        issue("unreadable_price", "price_with_tax", ~dropped & unread("price_with_tax", "decimal(12,2)")),
        issue("unreadable_tip", "total_tip", ~dropped & unread("total_tip", "decimal(12,2)")),
    )
    found = raw.select("line_id", "upload_id", "restaurant_id", "source_file", "line_no", F.inline(F.array_compact(issues)))
    return found.select("line_id", "issue", "upload_id", "restaurant_id", "source_file", "line_no", "value")
