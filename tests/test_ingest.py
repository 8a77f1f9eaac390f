"""Till ingestion: ticket replacement against a sequential replay, upload summary, merges."""

import datetime

import pytest
import regex
from pyspark.sql import functions as F

from comanda import schemas
from comanda.operators import ingest as ing
from comanda.sources.tables import Tables

_EDGE = regex.compile(r"^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+$")


def _clean(s):
    return _EDGE.sub("", s or "")


def replay(raw_rows):
    """Apply uploads one at a time, as the till upload handler does: delete, then insert."""
    uploads = {}
    for r in raw_rows:
        uploads.setdefault(r["upload_id"], []).append(r)
    stored = []
    for upload_id in sorted(uploads, key=lambda u: (uploads[u][0]["uploaded_at"], u)):
        lines = sorted(uploads[upload_id], key=lambda r: r["line_no"])
        kept = [r for r in lines if _clean(r["product_name"]) and "===" not in r["product_name"]]
        refs = {_clean(r["order_ref"]) for r in kept if _clean(r["order_ref"])}
        rest = lines[0]["restaurant_id"]
        stored = [s for s in stored if not (s["restaurant_id"] == rest and _clean(s["order_ref"]) in refs)]
        stored.extend(kept)
    return sorted(r["line_id"] for r in stored)


def _raw(spark, rows):
    return spark.createDataFrame(rows, schemas.POS_EXPORT_LINES)


def _line(line_id, upload_id, restaurant_id, at, line_no, ref, product, qty="1", price="100"):
    return (line_id, upload_id, restaurant_id, "f.csv", at, None, line_no, ref, "2026-05-01 12:00:00", None, None,
            product, qty, "2", price, "0")


T0 = datetime.datetime(2026, 5, 2, 8, 0)
T1 = datetime.datetime(2026, 5, 3, 8, 0)
T2 = datetime.datetime(2026, 5, 3, 8, 5)


@pytest.fixture
def uploads(spark):
    rows = [
        # first upload of restaurant 1: two tickets, a blank ref, a separator row
        _line(1, 10, 1, T0, 1, "501", "té verde"),
        _line(2, 10, 1, T0, 2, "501", "té verde"),
        _line(3, 10, 1, T0, 3, "502", "pan"),
        _line(4, 10, 1, T0, 4, "", "agua"),
        _line(5, 10, 1, T0, 5, "502", "'=========='"),
        # correction: ticket 501 shrinks to one line; blank ref line again
        _line(6, 11, 1, T1, 1, "501", "Té Verde"),
        _line(7, 11, 1, T1, 2, "", "agua"),
        # same ticket number in another restaurant stays apart
        _line(8, 12, 2, T1, 1, "501", "jugo"),
        # identical re-upload of 11 a few minutes later
        _line(9, 13, 1, T2, 1, "501", "Té Verde"),
        _line(10, 13, 1, T2, 2, "", "agua"),
        # a line with blank product is skipped
        _line(11, 13, 1, T2, 3, "502", "   "),
    ]
    return rows


def test_pos_ingest_matches_sequential_replay(spark, uploads):
    rest = spark.createDataFrame([(1, "n", None, True, 7, None), (2, "s", None, True, 7, None)], schemas.RESTAURANTS)
    out = ing.pos_ingest(_raw(spark, uploads), rest)
    got = sorted(r.id for r in out.collect())
    names = schemas.POS_EXPORT_LINES.fieldNames()
    assert got == replay([dict(zip(names, r)) for r in uploads])
    # blank-ref lines double on a repeated upload; ticket 501 keeps only the latest upload's line
    assert got == [3, 4, 7, 8, 9, 10]


def test_pos_ingest_is_stable_under_repartition(spark, uploads):
    rest = spark.createDataFrame([(1, "n", None, True, 7, None), (2, "s", None, True, 7, None)], schemas.RESTAURANTS)
    raw = _raw(spark, uploads)
    a = sorted(ing.pos_ingest(raw, rest).collect())
    b = sorted(ing.pos_ingest(raw.repartition(7), rest).collect())
    assert a == b


def test_upload_summary_counts_replacements(spark, uploads):
    rest = spark.createDataFrame([(1, "n", None, True, 7, None), (2, "s", None, True, 7, None)], schemas.RESTAURANTS)
    got = {r.upload_id: r for r in ing.upload_summary(_raw(spark, uploads), rest).collect()}
    assert (got[10].lines, got[10].imported, got[10].skipped, got[10].tickets, got[10].replaced_lines) == (5, 4, 1, 2, 0)
    assert (got[11].imported, got[11].tickets, got[11].replaced_lines) == (2, 1, 2)
    assert got[12].replaced_lines == 0
    # the identical second upload replaces exactly the first copy's non-blank-ref lines
    assert (got[13].imported, got[13].skipped, got[13].replaced_lines) == (2, 1, 1)


def test_replace_tickets_is_idempotent(spark, uploads):
    rest = spark.createDataFrame([(1, "n", None, True, 7, None), (2, "s", None, True, 7, None)], schemas.RESTAURANTS)
    raw = _raw(spark, uploads)
    snapshot = ing.pos_ingest(raw.where(F.col("upload_id") == 10), rest)
    batch = ing.upload_lines(raw.where(F.col("upload_id") != 10), rest)
    once = ing.replace_tickets(snapshot, batch)
    twice = ing.replace_tickets(once, batch)
    def tickets(df):
        return sorted((r.restaurant_id, r.order_ref) for r in df.where("order_ref != ''").collect())

    assert tickets(once) == tickets(twice)
    assert sorted(r.id for r in once.collect()) == [3, 4, 7, 8, 9, 10]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_pos_ingest_matches_replay_on_tables(spark, data_dir, folder):
    t = Tables(spark, f"{data_dir}/{folder}")
    raw = t.pos_export_lines
    got = sorted(r.id for r in ing.pos_ingest(raw, t.restaurants).select("id").collect())
    assert got == replay([r.asDict() for r in raw.collect()])
