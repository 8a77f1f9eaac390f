"""Corpus jobs over stored tables: functions of the session and the folder that holds ``documents.parquet`` etc."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comanda.llm import bpe, code_search, filter_audit, licenses, mixing, near_duplicates, passages, quality, rules, secrets, topk
from comanda.llm.tables import read


def word_bpe_vocabulary(folder: str | None = None) -> str:
    """Content of ``word_bpe_49k.json`` in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def token_digests(spark: SparkSession, base: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    encoded = bpe.encode(read(spark, base, "documents"), word_bpe_vocabulary())
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """Words that a mix of all sources takes from every document."""
    return mixing.mix(read(spark, base, "documents"))


def secret_spans(spark: SparkSession, base: str) -> DataFrame:
    """Credentials in every document: counts of the base kinds, a digest of their places, and all places."""
    found = secrets.scan(read(spark, base, "documents").select("doc_id", "text"))
    kinds = [rule.kind for rule in secrets.BASE_RULES]
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base_spans = F.filter("secrets", lambda s: s["kind"].isin(kinds))
    return found.select("row.doc_id", *map(count, kinds), F.sha2(listed(base_spans), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Quality score of every document, by a model trained on the documents that aren't held out."""
    docs = read(spark, base, "documents")
    model = quality.train(docs, read(spark, base, "labels"))
    scored = docs.select("doc_id", quality.held_out().alias("held_out"), quality.score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality.THRESHOLD).cast("int"))


def rule_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Measurements of every document, whether it fails the base policy, and whether the current policy keeps it."""
    base_failed = ~rules.passes("base")
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    kept = ~base_failed & rules.passes()
    return rules.ledger(read(spark, base, "documents")).select(*columns, base_failed.alias("base_failed"), kept.alias("kept"), "failures")


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = read(spark, base, "embeddings")
    return topk.top_k(vectors, vectors.where("vec_id % 20 = 0"))


def similar_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The 5 vectors nearest to every fiftieth vector by cosine, found through their binary codes."""
    vectors = read(spark, base, "embeddings")
    return code_search.nearest(vectors, vectors.where("vec_id % 50 = 0"))


def filter_effects(spark: SparkSession, base: str) -> DataFrame:
    """What five quality filters remove from each language, in every order in which they could run."""
    return filter_audit.audit(read(spark, base, "documents"), read(spark, base, "labels"))


def near_duplicate_classes(spark: SparkSession, base: str) -> DataFrame:
    """The class of exact and near copies that every document belongs to."""
    return near_duplicates.duplicate_classes(read(spark, base, "documents"))


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """What remains of every document when all passages that occur earlier are removed."""
    found = passages.without_repeats(read(spark, base, "documents"))
    n_removed = (F.col("n_bytes") - F.length("kept")).alias("n_removed")
    n_spans = F.size("removed").cast("long").alias("n_spans")
    return found.select("doc_id", "n_bytes", n_removed, n_spans, F.sha2("kept", 256).alias("kept_sha256"))


def licence_notices(spark: SparkSession, base: str) -> DataFrame:
    """Every licence notice in the documents, with its family."""
    docs = read(spark, base, "documents")
    found = licenses.look_up(docs)
    return licenses.notices(docs, licenses.train(docs, found), found)
