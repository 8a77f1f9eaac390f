from datetime import date, datetime

from comanda.llm import url_filter

ENTRIES = [
    ("ads", "bad.org", "add", date(2025, 1, 10)), ("ads", "bad.org", "remove", date(2025, 2, 1)), ("ads", "bad.org", "add", date(2025, 3, 1)),
    ("spam", "www.bad.org/x", "add", date(2025, 1, 1)), ("spam", "same.day", "add", date(2025, 1, 1)), ("spam", "same.day", "remove", date(2025, 1, 1)),
    ("ads", "bad.org", "add", date(2025, 1, 10)), (None, "ok.org", "add", date(2025, 1, 1)), ("ads", None, "add", date(2025, 1, 1)),
]
CAPTURES = [
    (1, "http://bad.org/", datetime(2025, 1, 9), []), (2, "https://WWW.bad.org:80/a?b", datetime(2025, 1, 10, 23), ["ads"]),
    (3, "http://bad.org.", datetime(2025, 2, 1), []), (4, "http://u@www.bad.org/x/?q#f", datetime(2025, 3, 5), ["ads", "spam"]),
    (5, "http://notbad.org/x", datetime(2025, 3, 5), []), (6, "http://same.day", datetime(2025, 3, 5), []), (7, "no url", datetime(2025, 3, 5), []),
    (8, None, datetime(2025, 3, 5), []), (9, "http://bad.org", None, []), (None, "http://bad.org", datetime(2025, 5, 1), ["ads"]), (1, "http://ok.org", datetime(2025, 5, 1), []),
]


def test_captures_are_judged_by_entries_active_when_fetched(spark):
    captures = spark.createDataFrame([(*c[:3], "x") for c in CAPTURES], "page_id long, url string, fetched_at timestamp_ntz, pattern string")
    entries = spark.createDataFrame(ENTRIES, "category string, pattern string, action string, day date")
    found = url_filter.judge(captures, entries).collect()
    assert sorted(((r.page_id, r.categories) for r in found), key=str) == sorted(((c[0], c[3]) for c in CAPTURES), key=str)
    assert all(r.blocked == bool(r.categories) for r in found)
    assert url_filter.judge(captures.limit(0), entries).collect() == []
    assert not any(r.blocked for r in url_filter.judge(captures, entries.limit(0)).collect())
