"""Mix sources to target weights, exact to the word and the same on every run.

Each source gets a budget of words. Its documents are put in a random but fixed order by a hash of their ids, and
taken in that order until the budget is spent; a budget above the source's size takes the source in whole epochs
first. What a document contributes follows from the number of words before it. These prefix sums are distributed:
the order is cut into slices of the hash range, a sum per slice gives each slice its start, and within a slice the sum
runs over a bounded number of rows, however large its source is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comanda.llm.tables import checkpoint

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in code point order, repeating.
WEIGHTS = (5, 2, 1)
#: No source is taken more often than this.
MAX_EPOCHS = 3
#: Rows of a source that one slice holds, about.
SLICE_ROWS = 20_000


def word_count(text: str | Column) -> Column:
    """Number of words; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """The budget of each source: ``source``, ``source_no``, ``rows``, ``source_size``, ``target``.

    ``sizes`` has ``source`` and ``size`` per document. All targets add up to all sizes, and are shared out by weight;
    what a source can't use within ``max_epochs`` goes to the others by weight. In order of the limit that each source
    has per unit of weight, the sources at their limit come first, so running sums over this table of one row per
    source find the level that all others get.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "source_no")
    level = (F.col("total") - F.col("limits_before")) / F.col("weights_from_here")
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.col("source_no") - 1) % len(weights) + 1).cast("int"))
    return (
        sizes.groupBy("source")
        .agg(F.count("*").alias("rows"), F.sum("size").alias("source_size"))
        .withColumn("source_no", F.row_number().over(by_name))
        .withColumn("weight", weight)
        .withColumn("limit", max_epochs * F.col("source_size"))
        .withColumn("total", F.sum("source_size").over(Window.partitionBy()))
        .withColumn("limits_before", F.sum("limit").over(by_limit) - F.col("limit"))
        .withColumn("weights_from_here", F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", F.when(level * F.col("weight") <= F.col("limit"), level))
        .withColumn("level", F.first("level", ignorenulls=True).over(by_limit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
        .withColumn("target", F.least(F.col("limit").cast("double"), F.col("level") * F.col("weight")))
        .select("source", "source_no", "rows", "source_size", "target")
    )


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS, seed: int = 0) -> DataFrame:
    """How many words of every document the mix takes.

    Returns one row per input row: ``doc_id``, ``size``, ``source_size``, ``target`` and ``taken``, which counts
    repeats. The sum of ``taken`` over a source is its target, rounded: the last document is cut where the budget
    ends. Null sources form one source; null or empty texts have size 0 and are never taken; rows with equal ids
    follow each other in the order of their sizes. An empty table gives an empty result.
    """
    sizes = checkpoint(docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), word_count("text").alias("size")))
    targets = source_targets(sizes, weights, max_epochs).withColumnRenamed("source", "of")
    place = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11)  # 53 bits, exact as a double
    n_slices = F.ceil(F.col("rows") / SLICE_ROWS)
    placed = (
        sizes.join(targets, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("place", place)
        .withColumn("slice", F.floor(F.col("place") * F.lit(2.0**-53) * n_slices))
        .drop("of", "source", "rows")
    )
    slices = placed.groupBy("source_no", "slice").agg(F.sum("size").alias("slice_size"))
    before = F.sum("slice_size").over(Window.partitionBy("source_no").orderBy("slice")) - F.col("slice_size")
    starts = slices.select("source_no", "slice", before.alias("start"))
    in_slice = Window.partitionBy("source_no", "slice").orderBy("place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - epochs * F.col("source_size") - F.col("start") - (F.sum("size").over(in_slice) - F.col("size"))
    taken = epochs * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest))
    return placed.join(starts, ["source_no", "slice"]).select("doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of a mix, with their columns: as many copies of each as :func:`mix` takes.

    The document at the end of a source's budget is cut after its last word within it. Documents that the mix doesn't
    take are left out. Rows with equal ids and sizes are taken equally often.
    """
    amounts = mix(docs, **options).groupBy("doc_id", "size").agg(F.max("taken").alias("taken")).where("taken > 0")
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("of"), word_count("text").alias("words"))
    taken = rows.join(amounts, F.col("of").eqNullSafe(F.col("doc_id")) & (F.col("words") == F.col("size")))
    copies = taken.withColumn("copy", F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")))))
    left = (F.col("taken") - (F.col("copy") - 1) * F.col("size")).cast("int")
    words = F.split("row.text", r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")  # each with the space before it
    text = F.when(left < F.col("size"), F.array_join(F.slice(words, 1, left), "")).otherwise(F.col("row.text"))
    return copies.select(F.col("row").withField("text", text).alias("row")).select("row.*")
