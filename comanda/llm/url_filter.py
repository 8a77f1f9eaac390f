"""Judge web captures by the block list entries that were active when they were fetched.

List entries are dated: a pattern is added, and may later be removed and added again. Each becomes an interval of
validity. A pattern is a host, which also covers its subdomains, or a whole URL without scheme, query and fragment.
Captures are first reduced to distinct hosts and days, so a host that holds a large share of all captures is looked up
once a day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def host_of(url: str | Column) -> Column:
    """The host in lower case, without user, port and final dot; null if there is none."""
    host = F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+?)\.?(?:[:/?#]|$)", 1)
    return F.nullif(host, F.lit(""))


def page_of(url: str | Column) -> Column:
    """Host and path, without a final slash."""
    path = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*?)/*(?:[?#]|$)", 1)
    return F.concat(host_of(url), path)


def intervals(entries: DataFrame) -> DataFrame:
    """Validity of each ``category`` and ``pattern``: from the day ``valid_from`` up to, but not on, ``valid_to``.

    ``entries`` has ``category``, ``pattern``, ``action`` ("add" or "remove") and ``day``. On one day a removal counts
    last. Entries with a null are ignored.
    """
    by_day = entries.select("category", "pattern", "action", "day").dropna().groupBy("category", "pattern", "day").agg(F.max("action").alias("action"))
    following = F.lead("day").over(Window.partitionBy("category", "pattern").orderBy("day"))
    return by_day.withColumn("valid_to", following).where("action = 'add'").select("category", "pattern", F.col("day").alias("valid_from"), "valid_to")


def _active(keys: DataFrame, valid: DataFrame, by: list[str]) -> DataFrame:
    """Categories active for each ``by`` (which includes ``day``) whose ``pattern`` has an interval that holds the day."""
    holds = (F.col("day") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("day") < F.col("valid_to")))
    return keys.join(valid, "pattern").where(holds).groupBy(*by).agg(F.array_sort(F.collect_set("category")).alias("categories"))


def judge(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """``page_id``, ``host``, ``categories`` active for the capture when fetched, and ``blocked``, a row per input row.

    ``captures`` has ``page_id``, ``url`` and ``fetched_at``. A capture without a readable URL or a time has no
    categories and isn't blocked.
    """
    seen = captures.select("page_id", host_of("url").alias("host"), page_of("url").alias("page"), F.to_date("fetched_at").alias("day"))
    valid = intervals(entries)
    parts = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda k: F.array_join(F.slice(parts, k, F.size(parts)), "."))
    hosts = seen.select("host", "day").dropna().distinct().withColumn("pattern", F.explode(parents))
    pages = seen.where("page <> host").select("page", "day").dropna().distinct().withColumn("pattern", F.col("page"))
    by_host = _active(hosts, valid, ["host", "day"]).withColumnRenamed("categories", "of_host")
    by_page = _active(pages, valid, ["page", "day"]).withColumnRenamed("categories", "of_page")
    none = F.array().cast("array<string>")
    found = F.array_sort(F.array_union(F.coalesce("of_host", none), F.coalesce("of_page", none)))
    judged = seen.join(by_host, ["host", "day"], "left").join(by_page, ["page", "day"], "left")
    return judged.select("page_id", "host", found.alias("categories"), (F.size(found) > 0).alias("blocked"))
