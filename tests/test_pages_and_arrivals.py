"""Page extraction on awkward markup, streams fed in any order, and quoted CSV cells."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from scorekit.functions.html import page_content
from scorekit.plans import runs
from scorekit.sources.csv import read_csv_export
from scorekit.streaming import jobs as streams


@pytest.mark.parametrize(("html", "title", "text"), [
    ("<title>Price &#x24;5</title><p>It costs &#x24;5 &#38;copy;</p>", "Price $5", "It costs $5 &copy;"),
    ("<!-- <title>old</title> --><title>new</title>", "new", ""),
    ('<meta content="A > B" property="og:title"><title>other</title>', "A > B", ""),
    ("<title>never closed<p>text", None, "never closed\ntext"),
    ("<title> &nbsp; </title><h1>Se<i>cond</i></h1><p>a\nb</p>", "Second", "Second\na b"),
    ("<form><p>page in a form</p><select><option>x</select></form>", None, "page in a form"),
    ('<script>var a = "<!--";</script><p>after</p>', None, "after"),
    ('<div class="shareholders"><p>report</p></div>', None, "report"),
    ('<p>own</p><div class="comments"><div>one</div><div>two</div></div><p>end</p>', None, "own\nend"),
    ("<nav>menu</nav><article><table><tr><td>a</td><td>b</td></tr></table></article><footer>end</footer>", None, "a b"),
    ("plain text < 5 & more", None, "plain text < 5 & more"),
])
def test_page_content(html, title, text):
    assert page_content(html) == (title, text)


def test_time_grows_with_page_length_only():
    start = time.perf_counter()
    for piece in ("<nav>", '<a title="', "<!--", "<b", "</div>", "<h1>"):
        page_content(piece * (500_000 // len(piece)))
    assert time.perf_counter() - start < 30


def test_stream_takes_files_in_any_order(spark, sf0001, tmp_path):
    """Scores stored newest first, over several batches and with late repeats, given by URI."""
    scores = spark.read.parquet(os.path.join(sf0001, "run_scores.parquet"))
    folder = tmp_path / "tables"
    parts = scores.withColumn("part", F.ntile(5).over(Window.orderBy(F.desc("scored_at")))).cache()
    for k in range(1, 6):
        parts.where(F.col("part") == k).drop("part").coalesce(1).write.mode("append").parquet(f"{folder}/run_scores.parquet")
        if k in (2, 5):
            spark.read.parquet(os.path.join(sf0001, "run_log.parquet")).write.mode("overwrite").parquet(f"{folder}/run_log.parquet")
            current = streams.run_metrics_stream(spark, f"file:{folder}")
    scores.limit(50).coalesce(1).write.mode("append").parquet(f"{folder}/run_scores.parquet")
    current = streams.run_metrics_stream(spark, f"file:{folder}")
    got = {(r["run_id"], r["split"]): (r["tp"], r["fp"], r["fn"], r["tn"]) for r in current.collect()}
    want = {(r["run_id"], r["split"]): (r["tp"], r["fp"], r["fn"], r["tn"]) for r in runs.run_confusion_counts(spark, sf0001).collect()}
    assert got == want


def test_csv_cells_keep_commas_quotes_and_line_breaks(spark, tmp_path):
    path = tmp_path / "export.csv"
    path.write_text('customer_id,gender,churn\n2.0,"say ""hi"", ok",1\n3,"two\nlines",0\nx,plain,1\n')
    rows = read_csv_export(spark, str(path)).collect()
    assert [(r["customer_id"], r["gender"], r["churn"]) for r in sorted(rows, key=lambda r: r["gender"], reverse=True)
            ] == [(3, "two\nlines", "0"), (2, 'say "hi", ok', "1"), (None, "plain", "1")]
