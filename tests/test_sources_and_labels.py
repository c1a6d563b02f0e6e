"""CSV exports with different column orders, and text-label encoding."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from scorekit.operators.labels import apply_label_codes, fit_label_codes
from scorekit.sources.churn import load_sources, union_sources
from scorekit.sources.csv import export_names, read_csv_exports


def _write(path: str, text: str) -> None:
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_csv_exports_union_by_name_and_type(spark):
    folder = tempfile.mkdtemp(prefix="csv-exports-")
    a = os.path.join(folder, "export_a.csv")
    b = os.path.join(folder, "export_b.csv")
    # Made-up customer lines; the second file orders its columns differently and lacks a column.
    _write(a, "customer_id,age,gender,subscription_type,contract_length,days_since_contact,churn\n"
              "1,34.0,Female,Basic,Annual,5,1\n"
              "2,NA,Male, Basic,Monthly,,0.0\n"
              "3,4O,Male,Basic,Monthly,1,1\n"
              "4,50,Male,Premium,Annual,2,\n")
    _write(b, "churn,contract_length,subscription_type,gender,customer_id,age\n"
              "1.0,Quarterly,Standard,Female,1,35\n"
              "0,Annual,#N/A,Male,5,1e1\n")
    frames = read_csv_exports(spark, export_names([a, b]))
    stacked = union_sources(frames)
    assert stacked.count() == 6
    assert stacked.filter(F.col("source") == "export_b").select("days_since_contact").distinct().collect()[0][0] is None
    assert stacked.filter("customer_id = 1 AND source = 'export_b'").collect()[0]["age"] == "35"
    valid, quarantine = load_sources(frames)
    q = quarantine.collect()
    assert [(r["source"], r["customer_id"], r["column_name"]) for r in q] == [("export_a", 3, "age")]
    rows = {(r["source"], r["customer_id"]): r for r in valid.collect()}
    assert rows[("export_a", 1)]["age"] == 34.0 and rows[("export_a", 1)]["churn"] == 1
    assert rows[("export_a", 2)]["age"] is None and rows[("export_a", 2)]["subscription_type"] == " Basic"
    assert rows[("export_a", 4)]["churn"] is None
    assert rows[("export_b", 5)]["age"] == 10.0 and rows[("export_b", 5)]["subscription_type"] is None


def test_missing_csv_file_fails(spark):
    with pytest.raises(FileNotFoundError):
        read_csv_exports(spark, {"gone": "/nonexistent/folder/gone.csv"})


def test_missing_label_column_fails(spark):
    df = spark.createDataFrame([(1, "a")], "customer_id long, gender string")
    with pytest.raises(ValueError):
        union_sources({"x": df})


def test_text_labels_are_coded_in_sorted_order(spark):
    train = spark.createDataFrame([("Yes",), ("No",), ("Yes",)], "churn string")
    codes = fit_label_codes(train, "churn")
    assert codes == {"No": 0, "Yes": 1}
    assert [r[0] for r in apply_label_codes(train, "churn", codes).collect()] == [1, 0, 1]
    unseen = spark.createDataFrame([("Maybe",)], "churn string")
    with pytest.raises(Exception):
        apply_label_codes(unseen, "churn", codes).collect()
