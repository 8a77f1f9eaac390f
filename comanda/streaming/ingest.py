"""Continuous ingestion of till uploads and guest surveys with Structured Streaming.

Till uploads: each micro-batch of uploads is merged into the stored sales table
(:func:`comanda.plans.sales.apply_uploads`), which is current after every batch
and read as it is. The table holds each ticket's latest upload, by the upload
order ``(uploaded_at, upload_id)`` and not by when a file was processed. So late
corrections (months after the week they cover) are never dropped, and no
watermark is used. A batch that Spark repeats after a stop, or an upload that is
delivered twice, finds its lines stored and adds nothing.

Surveys: each submission is flattened into answer rows as it arrives and
appended (file sink, exactly once) to the answers table; the responses table
is appended by a second query over the same source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from comanda import schemas
from comanda.operators import surveys as sv
from comanda.plans.sales import apply_uploads
from comanda.sources.tables import read_table
from comanda.store import Store


def pos_upload_stream(spark: SparkSession, landing: str, max_files_per_trigger: int = 10) -> DataFrame:
    """Uploads arriving as Parquet files under ``landing`` (declared schema, never inferred)."""
    return (
        spark.readStream.schema(schemas.POS_EXPORT_LINES)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing)
    )


def start_pos_ingest(
    spark: SparkSession, landing: str, base: str, sales: str, checkpoint: str, available_now: bool = True
):
    """Start the upload stream: merge arriving uploads into ``pos_sales`` in the store at ``sales``.

    ``base`` holds the restaurants table (a fixed dimension). Returns the
    running ``StreamingQuery``.
    """
    restaurants = read_table(spark, base, "restaurants")
    store = Store(spark, sales)

    def merge(uploads: DataFrame, batch: int) -> None:
        apply_uploads(store, uploads, restaurants, f"{checkpoint}#{batch}")

    writer = pos_upload_stream(spark, landing).writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_sales(spark: SparkSession, sales: str) -> DataFrame:
    """The sales table as of the uploads applied so far."""
    return Store(spark, sales).read("pos_sales")


def survey_stream(spark: SparkSession, landing: str, max_files_per_trigger: int = 10) -> DataFrame:
    return (
        spark.readStream.schema(schemas.NPS_RESPONSES)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing)
    )


def start_survey_ingest(spark: SparkSession, landing: str, out: str, checkpoints: str, available_now: bool = True):
    """Start two queries appending flat answers and responses under ``out``; returns both."""
    src = survey_stream(spark, landing)
    started = []
    for name, df in (("answers", sv.flat_answers(src)), ("responses", sv.flat_responses(src))):
        w = df.writeStream.format("parquet").option("checkpointLocation", f"{checkpoints}/{name}")
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
        started.append(w.outputMode("append").start(f"{out}/{name}"))
    return started
