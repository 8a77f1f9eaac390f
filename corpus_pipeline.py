"""The corpus pipeline: from raw documents to token ids, one stage after another.

Each stage gets the session, the documents that the stage before kept, and the folder of the stored tables. All but the
last return documents with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comanda.llm import bpe, mixing, near_duplicates, quality, secrets
from comanda.llm.queries import word_bpe_vocabulary
from comanda.llm.tables import checkpoint, read


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = quality.train(docs, read(spark, sf_dir, "labels"))
    return docs.where(quality.score("text", model) >= quality.THRESHOLD)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each class of near duplicates, also among rows with equal ids or none."""
    rows = checkpoint(docs.select(F.monotonically_increasing_id().alias("key"), F.struct("*").alias("row")))
    classes = near_duplicates.duplicate_classes(rows.select(F.col("key").alias("doc_id"), "row.text"))
    others = checkpoint(classes.where("doc_id <> class_id").select(F.col("doc_id").alias("key")))
    return rows.join(others, "key", "left_anti").select("row.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mark."""
    text = secrets.redacted(F.col("row.text"), F.col("secrets"))
    return secrets.scan(docs).select(F.col("row").withField("text", text).alias("row")).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source gets its share of words."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the text they decode to."""
    return bpe.encode(docs, word_bpe_vocabulary())


STAGES = [
    ("quality classifier", keep_good),
    ("MinHash near-dedup", keep_one_of_each),
    ("secret scans", redact_secrets),
    ("mixing sources", mix_sources),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each stage's result is stored before the next reads it."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = checkpoint(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
