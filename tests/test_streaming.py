"""Streaming ingestion: uploads arriving in waves, with stops, give the batch result."""

import tempfile

from pyspark.sql import functions as F

from comanda.operators import ingest as ing
from comanda.sources.tables import Tables
from comanda.streaming import ingest as streams


def test_upload_stream_with_restarts_equals_batch(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    t = Tables(spark, base)
    raw = t.pos_export_lines
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    cut = raw.agg(F.percentile_approx(F.unix_seconds(F.col("uploaded_at").cast("timestamp")), 0.5)).first()[0]
    seconds = F.unix_seconds(F.col("uploaded_at").cast("timestamp"))
    # The second wave holds the later uploads, including corrections of tickets from the first.
    waves = [raw.where(seconds <= cut), raw.where(seconds > cut)]
    for i, wave in enumerate(waves):
        wave.repartition(4, "upload_id").write.parquet(f"{root}/landing/wave{i}")
        query = streams.start_pos_ingest(spark, f"{root}/landing/*", base, f"{root}/lines", f"{root}/chk")
        query.awaitTermination()
    # A restart with nothing new applies nothing twice.
    streams.start_pos_ingest(spark, f"{root}/landing/*", base, f"{root}/lines", f"{root}/chk").awaitTermination()
    got = streams.current_sales(spark, f"{root}/lines")
    want = ing.pos_ingest(raw, t.restaurants)
    assert got.count() == want.count()
    assert got.exceptAll(want.select(*got.columns)).count() == 0


def test_survey_stream_appends_each_submission_once(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    responses = Tables(spark, base).nps_responses
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    responses.where(F.col("id") % 2 == 0).write.parquet(f"{root}/landing/a")
    for q in streams.start_survey_ingest(spark, f"{root}/landing/*", f"{root}/out", f"{root}/chk"):
        q.awaitTermination()
    responses.where(F.col("id") % 2 == 1).write.parquet(f"{root}/landing/b")
    for q in streams.start_survey_ingest(spark, f"{root}/landing/*", f"{root}/out", f"{root}/chk"):
        q.awaitTermination()
    assert spark.read.parquet(f"{root}/out/responses").count() == responses.count()
    answers = spark.read.parquet(f"{root}/out/answers")
    assert answers.count() == responses.select(F.explode("answers")).count()
    assert answers.select("id").distinct().count() == answers.count()
