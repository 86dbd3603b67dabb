"""Tests that splits, folds and samples are exactly sized, balanced and deterministic."""

import pytest
from pyspark.sql.functions import col, desc

from cohortlens.operators import sampling
from cohortlens.plans import exploration, inputs, training, trajectories
from cohortlens.spec import KEY
from tests.support import make_df, setting, collect_sorted


@pytest.fixture(scope="module")
def enrollments(spark, small_dir):
    return inputs.enrollments(spark, small_dir)


def test_split_holds_out_20_percent_per_class_and_large_group(
    spark, small_dir, enrollments
):
    split_df = training.stratified_split(spark, small_dir)
    assert collect_sorted(split_df, *KEY, "at_risk") == collect_sorted(
        enrollments, *KEY, "at_risk"
    )
    split_pdf = split_df.withColumn("held_out", col("split") == "test").toPandas()
    for _, held_out in split_pdf.groupby("at_risk").held_out:
        assert held_out.sum() == round(len(held_out) / 5)
    assert (
        split_pdf.groupby("code_presentation").held_out.mean().between(0.1, 0.3).all()
    )


def test_holdout_size_rounds_to_nearest_row_for_small_classes(spark):
    sizes = {"a": 1, "b": 2, "c": 3, "d": 7, None: 8}
    labels = [label for label, size in sizes.items() for _ in range(size)]
    df = make_df(spark, {"id": "int", "label": "string"}, enumerate(labels))
    test_df = sampling.stratified_split(df, "label", ["id"]).where("split = 'test'")
    assert dict(test_df.groupBy("label").count().collect()) == {"c": 1, "d": 1, None: 2}


def test_split_and_sample_are_independent_of_row_order_and_partitioning(
    spark, enrollments
):
    samplers = sampling.stratified_split, sampling.seeded_sample
    expected = [collect_sorted(sampler(enrollments)) for sampler in samplers]
    repartitioned_df = enrollments.repartition(13).sortWithinPartitions(desc("region"))
    with setting(spark, "spark.sql.shuffle.partitions", 50):
        assert [
            collect_sorted(sampler(repartitioned_df)) for sampler in samplers
        ] == expected


def test_folds_are_balanced_within_each_class(enrollments):
    sizes = (
        sampling.assign_stratified_folds(enrollments, 5)
        .groupBy("at_risk", "fold")
        .count()
        .toPandas()
    )
    for _, fold_sizes in sizes.groupby("at_risk")["count"]:
        assert len(fold_sizes) == 5 and fold_sizes.max() - fold_sizes.min() <= 1


def test_sample_is_representative_of_population(spark, small_dir, enrollments):
    sample = exploration.seeded_sample(spark, small_dir).toPandas()
    population = enrollments.toPandas()
    assert len(sample.drop_duplicates().merge(population)) == 500
    for column in ("code_module", "code_presentation", "final_result"):
        proportions = [
            pdf[column].value_counts(normalize=True) for pdf in (sample, population)
        ]
        assert proportions[0].sub(proportions[1], fill_value=0).abs().max() < 0.1


def test_sample_respects_size_and_seed_and_is_independent_of_split(enrollments):
    assert sampling.seeded_sample(enrollments, 10**6).count() == enrollments.count()
    first, second = (
        collect_sorted(sampling.seeded_sample(enrollments, 20, seed)) for seed in (1, 2)
    )
    assert len(first) == 20 and first != second
    sampled_df = sampling.seeded_sample(sampling.stratified_split(enrollments))
    assert 70 < sampled_df.where("split = 'test'").count() < 130


def test_trajectory_sample_is_subset_of_wide_table(spark, odd_dir):
    sample = set(collect_sorted(trajectories.trajectory_sample(spark, odd_dir)))
    assert len(sample) == 40 and sample < set(
        collect_sorted(trajectories.trajectory_wide(spark, odd_dir))
    )
