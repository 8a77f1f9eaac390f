"""Product-name mappings: alias, category and ignore flags per tenant."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comanda.functions.ids import dense_ids, max_id
from comanda.functions.joins import bounded
from comanda.functions.text import strip_text

UNCATEGORIZED = "Uncategorized"

MAPPED_COLUMNS = (
    "id",
    "company_id",
    "restaurant_id",
    "order_ref",
    "date_open",
    "product_name",
    "name",
    "category",
    "quantity",
    "diners",
    "price_with_tax",
)


def _nonblank(c):
    return F.when(c.isNotNull() & (c != ""), c)


def apply_product_mapping(sales: DataFrame, mappings: DataFrame) -> DataFrame:
    """Display name and category for every sales line; ignored products drop out.

    A line matches the mapping with the same tenant and exactly the same
    product name (one hop). The alias replaces the name unless NULL or ''; the
    category defaults to 'Uncategorized'.
    """
    m = mappings.select(
        "company_id",
        "product_name",
        F.col("alternative_name").alias("_alias"),
        F.col("category_name").alias("_category"),
        F.coalesce(F.col("is_ignored"), F.lit(False)).alias("_ignored"),
    )
    joined = sales.join(bounded(m), ["company_id", "product_name"], "left")
    return joined.where(~F.coalesce(F.col("_ignored"), F.lit(False))).select(
        "id",
        "company_id",
        "restaurant_id",
        "order_ref",
        "date_open",
        "product_name",
        F.coalesce(_nonblank(F.col("_alias")), F.col("product_name")).alias("name"),
        F.coalesce(_nonblank(F.col("_category")), F.lit(UNCATEGORIZED)).alias("category"),
        "quantity",
        "diners",
        "price_with_tax",
    )


def mapping_worklist(sales: DataFrame, mappings: DataFrame) -> DataFrame:
    """Every distinct non-empty sold name per tenant with its mapping or the defaults."""
    names = sales.where(F.col("product_name") != "").select("company_id", "product_name").distinct()
    m = mappings.select(
        "company_id", "product_name", "alternative_name", "category_name", "is_ignored", F.lit(True).alias("_hit")
    )
    return (
        names.join(bounded(m), ["company_id", "product_name"], "left")
        .select(
            "company_id",
            "product_name",
            "alternative_name",
            F.when(F.col("_hit").isNull(), F.lit(UNCATEGORIZED)).otherwise(F.col("category_name")).alias("category_name"),
            F.coalesce("is_ignored", F.lit(False)).alias("is_ignored"),
        )
        .orderBy("company_id", "product_name")
    )


def mapping_upsert(mappings: DataFrame, changes: DataFrame, at=None) -> DataFrame:
    """Apply mapping edits keyed by ``(company_id, product_name)``.

    ``changes`` has ``seq, company_id, product_name, alternative_name,
    category_name, is_ignored``. Names empty after trimming are skipped; the
    last change per key wins; a '' category becomes 'Uncategorized'; a change
    replaces alias (NULL clears it), category and ignore flag, or adds a row. Changed rows keep their ``id`` and
    ``created_at``; added ones get the next ids, and ``at`` (now, by default).
    """
    w = Window.partitionBy("company_id", "product_name").orderBy(F.col("seq").desc())
    latest = (
        changes.where(strip_text(F.coalesce("product_name", F.lit(""))) != "")
        .withColumn("_n", F.row_number().over(w))
        .where("_n = 1")
        .select(
            "company_id",
            "product_name",
            "alternative_name",
            F.when(F.coalesce("category_name", F.lit("")) == "", F.lit(UNCATEGORIZED))
            .otherwise(F.col("category_name"))
            .alias("category_name"),
            F.coalesce("is_ignored", F.lit(False)).alias("is_ignored"),
        )
    )
    keys = ["company_id", "product_name"]
    untouched = mappings.join(latest.select(*keys), keys, "left_anti")
    judged = latest.join(mappings.select(*keys, "id", "created_at"), keys, "left")
    if at is None:  # read once, so that the result is the same whenever its rows are computed
        at = mappings.sparkSession.sql("SELECT CAST(CAST(current_timestamp() AS timestamp_ntz) AS string)").first()[0]
    added = dense_ids(judged.where("id IS NULL").drop("id"), "company_id", ["product_name"], max_id(mappings))
    added = added.withColumn("created_at", F.lit(at).cast("timestamp_ntz"))
    return untouched.unionByName(judged.where("id IS NOT NULL")).unionByName(added).select(*mappings.columns)


def spelling_key(name: str) -> str:
    """What all spellings of a name share: no accents, lower case, single spaces."""
    letters = (c for c in unicodedata.normalize("NFD", name) if not unicodedata.category(c).startswith("M"))
    return re.sub(r"\s+", " ", "".join(letters).lower())


def alias_suggestions(sales: DataFrame, mappings: DataFrame) -> DataFrame:
    """Sold names that are other spellings of a tenant's product, with the spelling that has the most sales lines.

    Names that are ignored or have an alias already are settled and take no part. So once all suggestions are saved as
    aliases, none are left. Lines are counted per name first: only distinct names are compared.
    """

    @F.pandas_udf("string")
    def spelling(names: pd.Series) -> pd.Series:  # Spark has no function that decomposes characters
        return names.map(spelling_key)

    keys = ["company_id", "product_name"]
    settled = mappings.where(F.coalesce("is_ignored", F.lit(False)) | (F.coalesce("alternative_name", F.lit("")) != ""))
    names = sales.groupBy(*keys).agg(F.count("*").alias("lines"), F.sum("price_with_tax").cast("decimal(22,2)").alias("revenue"), F.min("id").alias("first_id"))
    names = names.join(settled.select(*keys), keys, "left_anti").withColumn("spelling", spelling("product_name"))
    best = names.groupBy("company_id", "spelling").agg(
        F.max_by("product_name", F.struct("lines", -F.col("first_id"))).alias("suggested_name"), F.count("*").alias("spellings")
    )
    found = names.join(best.where("spellings > 1"), ["company_id", "spelling"]).where("product_name <> suggested_name")
    return found.select(*keys, "suggested_name", "lines", "revenue")
