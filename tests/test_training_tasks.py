"""Training tasks stay the same size however many customers there are."""

from __future__ import annotations

from scorekit.operators.models import spread_training


def test_training_lines_are_spread_by_number(spark):
    lines = spark.range(1000, numPartitions=2)
    sizes = [len(part) for part in spread_training(lines, 1000, most=100).rdd.glom().collect()]
    assert sum(sizes) == 1000 and max(sizes) <= 150
    assert spread_training(lines, 1000, most=500).rdd.getNumPartitions() == 2
