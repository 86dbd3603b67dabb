"""Tests for how a batch of student lookups is partitioned when computing explanations."""

from cohortlens.models.store import load_model
from cohortlens.operators import explanations, outreach
from cohortlens.sources.tables import read_table
from tests.support import setting


def test_small_lookup_batch_uses_at_most_one_partition_per_core(
    spark, small_dir, small_features, monkeypatch
):
    cores = spark.sparkContext.defaultParallelism
    explain = explanations.explain
    partition_counts = []

    def explain_spy(*args):
        explained_df = explain(*args)
        partition_counts.append(explained_df.rdd.getNumPartitions())
        return explained_df

    monkeypatch.setattr(explanations, "explain", explain_spy)
    monkeypatch.setattr(explanations, "MIN_ROWS_PER_TASK", 1)
    requests_df = read_table(spark, small_dir, "advisor_requests")
    with setting(spark, "spark.sql.shuffle.partitions", 3 * cores):
        outreach.look_up_students(
            requests_df, small_features, load_model(spark, small_dir, "compact")
        )
    assert partition_counts == [min(cores, requests_df.count())]
