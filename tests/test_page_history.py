"""Pages kept as files, changes between fetches, and the passages that answer a search."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.errors import PythonException

from scorekit.io import read_table
from scorekit.operators.web import change_rates
from scorekit.plans import pages


def test_page_files_give_the_records_of_the_table(spark, sf0001, tmp_path):
    stored = {r["response_id"]: r for r in read_table(spark, sf0001, "fetch_responses").filter("status BETWEEN 200 AND 299").collect()}
    for name, r in stored.items():
        (tmp_path / str(name)).write_bytes(r["body"] or b"")
    listing = spark.createDataFrame([(name, r["url"]) for name, r in stored.items()], "response_id long, url string")
    hosts = read_table(spark, sf0001, "host_resolutions")
    got = pages.import_page_files(listing, f"file:{tmp_path}", hosts)
    want = pages.page_records(spark, sf0001).filter("allowed").select(*got.columns)
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).isEmpty()


def test_only_the_head_of_allowed_files_is_read(spark, tmp_path):
    (tmp_path / "1").write_bytes(b"<p>one two</p><p>never read")
    (tmp_path / "2").write_bytes(b"")
    hosts = spark.createDataFrame([("a.com", "93.184.216.34"), ("b.com", "10.0.0.1")], "host string, addr string")
    listing = [(1, "http://a.com/"), (2, "http://a.com/x"), (3, "http://b.com/has-no-file")]

    def records(rows, **settings):
        df = spark.createDataFrame(rows, "response_id long, url string")
        return {r["response_id"]: r for r in pages.import_page_files(df, str(tmp_path), hosts, **settings).collect()}

    got = records(listing, max_bytes=14)
    assert set(got) == {1, 2}
    assert (got[1]["text"], got[1]["truncated"], got[1]["bytes_read"]) == ("one two", True, 14)
    assert (got[2]["title"], got[2]["truncated"], got[2]["bytes_read"]) == ("http://a.com/x", False, 0)
    with pytest.raises(PythonException, match="has-no-file|FileNotFound"):
        records(listing, allow_private=True)


def test_change_rates_compare_each_fetch_with_the_one_before(spark):
    """Fetches within an hour and across hours and days, stored in no order."""
    start = datetime(2026, 3, 1, 10, 50)
    texts = {"a": ["x", "x", "y", "x", "x", None, None], "b": ["x"], "c": ["x", "y"]}
    rows = [(url, start + timedelta(minutes=7 * i * i * (url != "c")), i, "title", text)
            for url, pages_ in texts.items() for i, text in enumerate(pages_)]
    df = spark.createDataFrame(rows[::-1], "url string, fetched_at timestamp_ntz, response_id long, title string, text string")
    got = {r["url"]: r for r in change_rates(df).collect()}
    assert {u: (r["fetches"], r["changes"]) for u, r in got.items()} == {"a": (7, 3), "b": (1, 0), "c": (2, 1)}
    assert got["a"]["last_changed_at"] == start + timedelta(minutes=7 * 25) and got["b"]["last_changed_at"] is None
    assert got["a"]["changes_per_day"] == pytest.approx(3 / (7 * 36 / 1440))
    assert got["b"]["changes_per_day"] is None and got["c"]["changes_per_day"] is None
    assert change_rates(df.limit(0)).count() == 0


def test_stored_pages_change_as_a_plain_walk_finds(spark, sf001):
    accepted = pages.accepted_with_fetch_time(read_table(spark, sf001, "fetch_responses"), read_table(spark, sf001, "host_resolutions"))
    last, changes = {}, {}
    for r in sorted(accepted.collect(), key=lambda r: (r["fetched_at"], r["response_id"])):
        page = (r["title"], r["text"])
        changes[r["url"]] = changes.get(r["url"], 0) + (last.get(r["url"], page) != page)
        last[r["url"]] = page
    assert {r["url"]: r["changes"] for r in pages.page_change_rates(spark, sf001).collect()} == changes
