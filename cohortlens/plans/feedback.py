"""Queries that classify learner feedback and evaluate the classifiers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from cohortlens.jobs import feedback as feedback_job
from cohortlens.models.text_classifier import fit_text_classifier
from cohortlens.operators import distributions, evaluation, feedback, zero_shot
from cohortlens.operators.sampling import stratified_split
from cohortlens.plans import inputs
from cohortlens.sources import storage

CONFIDENCE_BINS = 20


def classify_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each comment using keyword rules."""
    return feedback_job.classify_feedback(
        spark, data_dir, inputs.create_output_folder(spark)
    )


def classify_feedback_hybrid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify comments using the accessibility check, word-overlap scorer and keyword rules."""
    output_dir = inputs.create_output_folder(spark)
    return feedback_job.classify_feedback(
        spark, data_dir, output_dir, zero_shot.word_overlap
    )


def zero_shot_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each comment the category whose description has the highest word-overlap score."""
    classified = zero_shot.classify(
        inputs.load_feedback(spark, data_dir), zero_shot.word_overlap
    )
    return classified.select("feedback_id", "predicted_category", "confidence_score")


def train_feedback_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a text classifier on 80% of the labelled comments, then classify all comments."""
    comments = inputs.load_feedback(spark, data_dir)
    comments = comments.select("feedback_id", "feedback_text", "true_label")
    has_label = isnotnull("true_label")
    labelled = storage.materialize(
        stratified_split(comments.filter(has_label), "true_label", ["feedback_id"])
    )
    unlabelled = comments.filter(~has_label).withColumn("split", lit("unlabelled"))
    classifier = fit_text_classifier(labelled.filter(col("split") == "train"))
    return classifier.classify(labelled.unionByName(unlabelled)).drop("feedback_text")


def feedback_classifier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report precision, recall, F1 and accuracy of the keyword rules against the manual labels."""
    classified = inputs.classified_feedback(spark, data_dir)
    return evaluation.classification_report(
        classified, "true_label", "predicted_category"
    )


def validate_hybrid_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the hybrid classifier against the manual labels, overall and per method."""
    output_dir = inputs.create_output_folder(spark)
    return feedback_job.validate_classifier(
        spark, data_dir, output_dir, zero_shot.word_overlap
    )


def feedback_label_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate manual labels against keyword rule predictions, with totals."""
    classified = inputs.classified_feedback(spark, data_dir)
    return evaluation.label_crosstab(classified, "true_label", "predicted_category")


def feedback_confidence_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of the hybrid classifier's confidence scores, by accessibility flag."""
    comments = inputs.load_feedback(spark, data_dir)
    classified = feedback.classify_hybrid(comments, zero_shot.word_overlap)
    bins = {"confidence_score": CONFIDENCE_BINS}
    return distributions.histogram_by_class(
        classified, bins, "accessibility_flag"
    ).drop("measure")
