"""Ranking and classification metrics for model scores.

The operators take one row per scored enrollment and evaluate every ``by`` group, such as each
model or each cutoff, in the same pass. Rows are aggregated by score before sorting, so even a
score shared by a third of the cohort becomes a single row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    count,
    count_if,
    desc,
    desc_nulls_last,
    explode,
    floor,
    get,
    greatest,
    inline,
    isnotnull,
    lit,
    stack,
    struct,
    try_divide,
    when,
)

from cohortlens.functions.numeric import ratio_or_zero
from cohortlens.functions.risk import flagged
from cohortlens.operators.joins import join_lookup
from cohortlens.operators.ordering import (
    rank_summary,
    with_running_totals,
    group_window,
)
from cohortlens.sources import storage
from cohortlens.spec import DECISION_THRESHOLD, LABEL, RISK

SCORE_BINS = 2**16
MARGIN_LABEL = "All"


def outcome_counts(label: str = LABEL) -> list[Column]:
    """Return aggregates counting at-risk rows as ``pos`` and not-at-risk rows as ``neg``."""
    return [
        count_if(col(label) == 1).alias("pos"),
        count_if(col(label) == 0).alias("neg"),
    ]


def _cumulative_counts_by_threshold(
    scored: DataFrame, by: Sequence[str], sums: Sequence[str] = ()
) -> DataFrame:
    """Return cumulative counts per distinct score (``threshold``), from the highest score down."""
    score_counts = scored.groupBy(*by, col(RISK).alias("threshold")).agg(
        *outcome_counts(),
        lit(1).alias("point"),
        *(F.sum(name).alias(name) for name in sums),
    )
    return with_running_totals(
        score_counts, by, desc("threshold"), ["pos", "neg", "point"]
    )


def roc_curve(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute true and false positive counts and rates at each distinct score threshold."""
    return _cumulative_counts_by_threshold(scored, by).select(
        *by,
        col("point_so_far").alias("point_no"),
        "threshold",
        col("pos_so_far").alias("tp"),
        col("neg_so_far").alias("fp"),
        try_divide("pos_so_far", "pos_total").alias("tpr"),
        try_divide("neg_so_far", "neg_total").alias("fpr"),
    )


def precision_recall_curve(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute precision and recall at each distinct score threshold."""
    n_flagged = col("pos_so_far") + col("neg_so_far")
    return _cumulative_counts_by_threshold(scored, by).select(
        *by,
        col("point_so_far").alias("point_no"),
        "threshold",
        n_flagged.alias("n_flagged"),
        ratio_or_zero("pos_so_far", n_flagged).alias("precision"),
        ratio_or_zero("pos_so_far", "pos_total").alias("recall"),
    )


def _auc_aggregates() -> list[Column]:
    """Return ROC-AUC (ties count half) and average precision aggregates over cumulative counts."""
    pos, neg, tp, fp = map(col, ("pos", "neg", "pos_so_far", "neg_so_far"))
    n_pairs = F.sum(pos).cast("double") * F.sum(neg)
    return [
        try_divide(F.sum(neg * (tp - pos / 2)), n_pairs).alias("roc_auc"),
        ratio_or_zero(F.sum(pos * (tp / (tp + fp))), F.sum(pos)).alias("pr_auc"),
    ]


def with_curve_points(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add the ROC and precision-recall curve points for each row's score, and both AUCs."""
    counts = storage.materialize(
        _cumulative_counts_by_threshold(scored, by).withColumn("_group", struct(*by))
    )
    aucs = storage.materialize(counts.groupBy("_group").agg(*_auc_aggregates()))
    tp, fp = col("pos_so_far"), col("neg_so_far")
    points = join_lookup(counts, aucs, "_group").select(
        "_group",
        col("threshold").alias(RISK),
        tp.alias("tp"),
        fp.alias("fp"),
        try_divide(tp, "pos_total").alias("tpr"),
        try_divide(fp, "neg_total").alias("fpr"),
        (tp / (tp + fp)).alias("precision"),
        "roc_auc",
        "pr_auc",
    )
    # Tied scores can skew this join. Both sides come straight from a shuffle, so AQE splits it.
    joined = scored.withColumn("_group", struct(*by)).join(points, ["_group", RISK])
    return joined.select(*scored.columns, *points.columns[2:])


def evaluate(
    scored: DataFrame,
    by: Sequence[str] = (),
    threshold: float = DECISION_THRESHOLD,
    sums: Sequence[str] = (),
) -> DataFrame:
    """Compute exact ROC-AUC and average precision, plus precision and recall at ``threshold``.

    The columns named in ``sums`` are summed in the same pass.
    """
    is_flagged = col("threshold") >= threshold
    tp = F.sum(when(is_flagged, col("pos")))
    n_flagged = F.sum(when(is_flagged, col("pos") + col("neg")))
    return (
        _cumulative_counts_by_threshold(scored, by, sums)
        .groupBy(*by)
        .agg(
            *_auc_aggregates(),
            ratio_or_zero(tp, n_flagged).alias("precision"),
            ratio_or_zero(tp, F.sum("pos")).alias("recall"),
            *(F.sum(name).alias(name) for name in sums),
        )
    )


def compare_models(scored: DataFrame) -> DataFrame:
    """Evaluate each ``model_name`` and rank by ROC-AUC, breaking ties by name."""
    rank = rank_summary(desc_nulls_last("roc_auc"), "model_name")
    return evaluate(scored, ["model_name"]).withColumn("model_rank", rank)


def _group_size_aggregates() -> list[Column]:
    return [F.sum(col("pos") + col("neg")).alias("n"), F.sum("pos").alias("n_at_risk")]


def _compute_binned_auc(scored: DataFrame, by: Sequence[str], bins: int) -> DataFrame:
    """Estimate both AUCs by treating scores in a bin as tied, with an error bound covering both."""
    pos, neg, tp, fp = map(col, ("pos", "neg", "pos_so_far", "neg_so_far"))
    bin_window = group_window(by).orderBy(desc("bin"))
    best_precision = tp / (tp + fp - neg)
    worst_precision = (tp - pos + 1) / (tp + fp - pos + 1)
    is_ambiguous = col("mixed") & (pos > 0)
    roc_error = F.sum(when(is_ambiguous, pos / 2 * neg))
    precision_error = F.sum(
        when(is_ambiguous, pos * (best_precision - worst_precision))
    )
    error_bound = greatest(
        ratio_or_zero(roc_error, F.sum(pos).cast("double") * F.sum(neg)),
        ratio_or_zero(precision_error, F.sum(pos)),
    )
    return (
        scored.groupBy(*by, floor(col(RISK) * bins).alias("bin"))
        .agg(*outcome_counts(), (F.min(RISK) < F.max(RISK)).alias("mixed"))
        .withColumns({f"{c}_so_far": F.sum(c).over(bin_window) for c in ("pos", "neg")})
        .groupBy(*by)
        .agg(
            *_group_size_aggregates(),
            *_auc_aggregates(),
            error_bound.alias("error_bound"),
        )
    )


def approximate_auc(
    scored: DataFrame,
    by: Sequence[str],
    tolerance: float = 0.005,
    bins: int = SCORE_BINS,
) -> DataFrame:
    """Approximate ROC-AUC and average precision within ``tolerance`` from a score histogram.

    Shuffle size is bounded by the bin count rather than the row count. Groups whose scores fall
    into too few bins to guarantee the tolerance fall back to exact evaluation, which shuffles
    only those groups' scores. Nulls in ``by`` are treated as regular group values.
    """
    estimates = storage.checkpoint(_compute_binned_auc(scored, by, bins))
    exceeds_tolerance = col("error_bound") > tolerance
    accepted = estimates.filter(~exceeds_tolerance).drop("error_bound")
    rejected = estimates.filter(exceeds_tolerance)
    if rejected.isEmpty():
        return accepted
    if by:
        group_key = struct(*by).alias("_group")
        fallback_groups = storage.materialize(rejected.select(group_key))
        scored = join_lookup(
            scored.select(group_key, *by, LABEL, RISK), fallback_groups, "_group"
        )
    exact = (
        _cumulative_counts_by_threshold(scored, by)
        .groupBy(*by)
        .agg(*_group_size_aggregates(), *_auc_aggregates())
    )
    return accepted.unionByName(exact)


def confusion_matrix(
    scored: DataFrame, by: Sequence[str] = (), threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Return four rows per group, one per actual/predicted pair, including zero counts."""
    decision = flagged(col(RISK), threshold)
    cells = (
        struct(
            lit(actual).alias(LABEL),
            lit(predicted).alias("predicted_at_risk"),
            count_if((col(LABEL) == actual) & (decision == predicted)).alias("n"),
        )
        for actual in (0, 1)
        for predicted in (0, 1)
    )
    return (
        scored.groupBy(*by)
        .agg(array(*cells).alias("cells"))
        .select(*by, inline("cells"))
    )


def _count_label_pairs(
    df: DataFrame, true_col: str, pred_col: str, by: Sequence[str] = ()
) -> DataFrame:
    return (
        df.filter(isnotnull(true_col))
        .groupBy(*by, true_col, pred_col)
        .agg(count("*").alias("n"))
    )


def _class_counts(
    df: DataFrame,
    true_col: str,
    pred_col: str,
    by: Sequence[str],
    labels: Sequence[str],
) -> DataFrame:
    """Count the actual, predicted and correctly predicted rows for each ``label``."""
    class_labels = array_distinct(array(true_col, pred_col, *map(lit, labels)))
    is_true = col("label") == col(true_col)
    is_predicted = col("label") == col(pred_col)

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("n")).otherwise(0))

    return (
        _count_label_pairs(df, true_col, pred_col, by)
        .withColumn("label", explode(class_labels))
        .groupBy(*by, "label")
        .agg(
            count_where(is_true).alias("n_true"),
            count_where(is_predicted).alias("n_predicted"),
            count_where(is_true & is_predicted).alias("n_correct"),
        )
    )


def classification_report(
    df: DataFrame,
    true_col: str,
    pred_col: str,
    by: Sequence[str] = (),
    labels: Sequence[str] = (),
) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, macro/weighted averages, and accuracy.

    Rows with a null true label are excluded. Covers all observed classes plus those in ``labels``.
    """
    n_true, n_predicted, n_correct = map(col, ("n_true", "n_predicted", "n_correct"))
    accuracy = F.sum(n_correct).over(group_window(by)) / F.sum(n_true).over(
        group_window(by)
    )
    # Every report row is a weighted mean over classes; a class feeds its own row and both averages.
    report_rows = stack(
        lit(3),
        *(lit("class"), col("label"), lit(1.0)),
        *(lit("average"), lit("macro avg"), lit(1.0)),
        *(lit("average"), lit("weighted avg"), n_true.cast("double")),
    ).alias("row_type", "label", "weight")

    def weighted_mean(metric: Column) -> Column:
        return F.sum(metric * col("weight")) / F.sum("weight")

    return (
        _class_counts(df, true_col, pred_col, by, labels)
        .withColumn("accuracy", accuracy)
        .select(*by, n_true, n_predicted, n_correct, "accuracy", report_rows)
        .groupBy(*by, "row_type", "label")
        .agg(
            weighted_mean(ratio_or_zero(n_correct, n_predicted)).alias("precision"),
            weighted_mean(ratio_or_zero(n_correct, n_true)).alias("recall"),
            weighted_mean(ratio_or_zero(2 * n_correct, n_true + n_predicted)).alias(
                "f1"
            ),
            F.sum(n_true).alias("support"),
            F.max("accuracy").alias("accuracy"),
        )
    )


def risk_classification_report(
    scored: DataFrame, by: Sequence[str] = (), threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Build the ``classification_report`` for both risk classes at ``threshold``."""
    class_names = ["not_at_risk", "at_risk"]
    predictions = scored.select(
        *by,
        get(lit(class_names), LABEL).alias("outcome"),
        get(lit(class_names), flagged(col(RISK), threshold)).alias("decision"),
    )
    return classification_report(predictions, "outcome", "decision", by, class_names)


def label_crosstab(df: DataFrame, true_col: str, pred_col: str) -> DataFrame:
    """Cross-tabulate true and predicted labels in long form, with zero counts and 'All' margins."""
    predicted_categories = collect_set(pred_col).over(group_window([]))
    cells = (
        _count_label_pairs(df, true_col, pred_col)
        .withColumn("categories", predicted_categories)
        .withColumn("category", explode("categories"))
    )
    n = F.sum(when(col("category") == col(pred_col), col("n")).otherwise(0))
    totals = cells.cube(true_col, "category").agg(n.alias("n"))
    return totals.toDF(true_col, pred_col, "n").fillna(MARGIN_LABEL)
