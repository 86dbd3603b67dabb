"""Test that a hot key with a third of all rows is joined correctly and spread across tasks."""

import pytest
from pyspark.sql.functions import col, count, expr, spark_partition_id

from cohortlens.llm import hot_keys
from tests.support import setting, collect_sorted


@pytest.mark.parametrize("broadcast_keys", [1, 100])
def test_hot_key_join_avoids_skew_without_aqe(spark, monkeypatch, broadcast_keys):
    monkeypatch.setattr(hot_keys, "HOT_KEYS", broadcast_keys)
    skewed_key = expr(
        "case when id % 3 = 0 then -1 when id % 20 = 1 then -2 else id div 2 end"
    )
    df = spark.range(36_000).withColumn("key", skewed_key)
    totals = df.groupBy("key").agg(count("*").alias("rows")).where("key % 7 != 0")
    totals = totals.withColumn("value", 10 * col("key"))
    with (
        setting(spark, "spark.sql.adaptive.enabled", False),
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
    ):
        joined = hot_keys.join_totals(df, totals, "key", "value", ["id"])
        joined = joined.withColumn("task", spark_partition_id())
        expected = df.withColumn("value", expr("if(key % 7 != 0, 10 * key, null)"))
        assert collect_sorted(joined, *expected.columns) == collect_sorted(expected)
        assert joined.toPandas().task.value_counts(normalize=True).max() < 0.2
