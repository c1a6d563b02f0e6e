"""Size-checked broadcasts and copy numbering under a hot key."""

from __future__ import annotations

from pyspark.sql import functions as F

from scorekit.operators.joins import sized_broadcast
from scorekit.operators.splits import number_copies


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_sized_broadcast_falls_back_beyond_the_bound(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        big = spark.range(0, 2000).withColumn("k", F.col("id") % 50)
        small = spark.range(0, 50).withColumnRenamed("id", "k").withColumn("v", F.col("k") * 2)
        within = big.join(sized_broadcast(small, max_bytes=2000), on="k")
        beyond = big.join(sized_broadcast(small, max_bytes=100), on="k")
        assert "BroadcastHashJoin" in _plan(within)
        assert "BroadcastHashJoin" not in _plan(beyond)
        assert within.exceptAll(beyond).count() == 0 and within.count() == 2000
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")


def test_copies_of_a_hot_key_are_numbered_once_each(spark):
    hot = [("a", 1, "x")] * 5000
    other = [("a", 2, "y"), ("a", 2, "y"), ("b", 1, "z")]
    df = spark.createDataFrame(hot + other, "source string, customer_id long, v string")
    numbered = number_copies(df, ["source", "customer_id"])
    copies = sorted(r["copy"] for r in numbered.filter("customer_id = 1 AND source = 'a'").collect())
    assert copies == list(range(1, 5001))
    assert numbered.count() == len(hot) + len(other)
    assert numbered.groupBy("source", "customer_id", "copy").count().filter("count > 1").count() == 0
