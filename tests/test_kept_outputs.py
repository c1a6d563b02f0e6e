"""CSV exports, kept models, work lists and stores tied to an input folder."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from scorekit.io import files_digest, scoped
from scorekit.operators.joins import drop_repeats
from scorekit.operators.web import fetch_worklist
from scorekit.plans import churn


def test_csv_exports_keep_their_cells(spark, tmp_path):
    first, second = tmp_path / "a.csv", tmp_path / "b.csv"
    first.write_text('customer_id,gender,churn\n9007199254740993.0,"x, ""y""\nz",1\n2.0,NA,\n')
    second.write_text("churn,extra,customer_id,gender\n0, kept ,2,F\n")
    rows = {(r["source"], r["customer_id"]): (r["gender"], r["churn"], r["extra"])
            for r in churn.import_csv(spark, {"a": str(first), "b": str(second)}).collect()}
    assert rows == {("a", 9007199254740993): ('x, "y"\nz', "1", None), ("a", 2): (None, None, None), ("b", 2): ("F", "0", " kept ")}
    with pytest.raises(FileNotFoundError):
        churn.import_csv(spark, {"a": str(tmp_path / "none.csv")})


def test_kept_model_scores_as_the_fitted_one(spark, sf0001):
    split, model = churn.trained_model(spark, sf0001)
    path = churn.save_model(spark, model, "kept_model_test", 0.3, ["No", "Yes"])
    for kept in (churn.load_model(spark, path), churn.load_model(spark, "kept_model_test")):
        assert (kept.cutoff, kept.label_words) == (0.3, ["No", "Yes"])
        assert churn.score_positive(kept.pipeline, split).exceptAll(churn.score_positive(model, split)).isEmpty()
    with pytest.raises(FileNotFoundError):
        churn.load_model(spark, "never_kept")


def test_segments_add_up(spark, odd):
    rates = churn.churn_segment_rates(spark, odd)
    whole = rates.filter("gender IS NULL AND subscription_type IS NULL AND contract_length IS NULL").first()
    assert whole["customers"] == churn.churn_labelled_rows(spark, odd).select("source", "customer_id").distinct().count()
    parts = rates.filter("gender IS NOT NULL AND subscription_type IS NULL AND contract_length IS NULL")
    assert tuple(parts.agg(F.sum("customers"), F.sum("churned")).first()) == (whole["customers"], whole["churned"])


def test_stores_follow_the_folder_not_its_spelling(spark, tmp_path):
    assert len({scoped(spark, "t", spelling) for spelling in (f"{tmp_path}", f"{tmp_path}/", f"file:{tmp_path}", f"file://{tmp_path}")}) == 1
    spark.range(3).write.parquet(f"{tmp_path}/t")
    before = files_digest(spark, f"{tmp_path}/t")
    assert before == files_digest(spark, f"{tmp_path}/t")
    spark.range(3).write.mode("append").parquet(f"{tmp_path}/t")
    assert before != files_digest(spark, f"{tmp_path}/t")


def test_only_repeated_rows_are_dropped(spark):
    df = spark.createDataFrame([("v", 1), ("v", 1), ("w", 2), ("x", None), ("y", None)], "v string, k int")
    assert sorted(tuple(r) for r in drop_repeats(df, "k").fillna(0).collect()) == [("v", 1), ("w", 2), ("x", 0), ("y", 0)]


def test_worklist_leaves_out_fetched_and_blocked_urls(spark):
    def day(n):
        return datetime(2026, 1, n)
    queue = spark.createDataFrame(
        [("http://a.test/1", day(2)), ("http://a.test/1", day(1)), ("http://a.test/2", day(1)), ("http://a.test/3", day(1)),
         ("http://inside.test/", day(1)), ("mailto:x", day(1))], "url string, requested_at timestamp")
    answers = spark.createDataFrame([("a.test", "9.9.9.9"), ("inside.test", "10.0.0.1")], "host string, addr string")
    responses = spark.createDataFrame(
        [("http://a.test/1", 1, 500, day(3)), ("http://a.test/1", 2, None, day(4)), ("http://a.test/1", 2, None, day(4)),
         ("http://a.test/2", 3, 204, day(3)), ("http://a.test/2", 4, 500, day(4))],
        "url string, response_id long, status int, fetched_at timestamp")
    assert {tuple(r) for r in fetch_worklist(queue, answers, responses).collect()} == {
        ("http://a.test/1", "a.test", 2, day(1), 2, None), ("http://a.test/3", "a.test", 1, day(1), 0, None)}
