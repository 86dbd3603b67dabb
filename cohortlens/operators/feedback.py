"""Classification of learner feedback into categories, prioritizing accessibility issues.

Each comment is classified independently, so classification needs no shuffle and supports streaming.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, lower, struct, when

from cohortlens.functions.numeric import rounded_ratio
from cohortlens.functions.risk import as_flag
from cohortlens.functions.text import contains_any, null_to_empty
from cohortlens.operators import zero_shot

ACCESSIBILITY_CATEGORY = "accessibility_issue"
DEFAULT_CATEGORY = "content_quality"

# Lowercase keywords for each category. Order matters: the first matching category is used.
KEYWORDS = {
    ACCESSIBILITY_CATEGORY: (
        "screen reader",
        "caption",
        "transcript",
        "subtitle",
        "assistive",
        "contrast",
        "accessib",
        "couldn't access",
        "could not access",
        "tagged properly",
    ),
    "technical_issue": (
        "error",
        "bug",
        "broken",
        "crash",
        "login",
        "upload",
        "platform",
        "quiz closed",
        "website",
        "outage",
        "maintenance",
        "logged me out",
        "marked late",
    ),
    "pacing": (
        "too fast",
        "rushed",
        "deadline",
        "too many readings",
        "too much",
        "overwhelming",
        "chapters in one week",
        "between tmas",
        "between the midterm",
    ),
    "positive": (
        "great explanations",
        "really helped",
        "really enjoyed",
        "excellent tutor",
        "best online course",
        "very engaging",
        "well structured",
        "well organized",
    ),
    DEFAULT_CATEGORY: (
        "unclear",
        "confusing",
        "outdated",
        "poor audio",
        "hard to follow",
        "a lot to read",
    ),
}

# The confidence assigned to each rule type, and the minimum needed to accept a model prediction.
ACCESSIBILITY_RULE_CONFIDENCE = 0.85
KEYWORD_CONFIDENCE = 0.75
DEFAULT_CONFIDENCE = 0.5
MIN_MODEL_CONFIDENCE = 0.45

# ``classification_method`` values for comments that the hybrid classifier sends to the scorer.
BY_SCORER = "zero_shot"
UNSURE = "hybrid_low_confidence"

COURSE_WEEK_KEY = ("course_id", "week")


def _lowered(feedback: DataFrame) -> DataFrame:
    return feedback.withColumn("_lowered", lower(null_to_empty("feedback_text")))


def _matches_keywords(category: str) -> Column:
    return contains_any("_lowered", KEYWORDS[category])


def with_keyword_match(feedback: DataFrame) -> DataFrame:
    """Add ``keyword_match``: the first category with a keyword in the text, or null."""
    first_match = coalesce(
        *(when(_matches_keywords(category), category) for category in KEYWORDS)
    )
    return _lowered(feedback).select(
        *feedback.columns, first_match.alias("keyword_match")
    )


def _answer(category: Column, confidence: Column, method: str) -> Column:
    return struct(
        category.alias("predicted_category"),
        confidence.alias("confidence_score"),
        lit(method).alias("classification_method"),
        as_flag(category == ACCESSIBILITY_CATEGORY).alias("accessibility_flag"),
    )


def _keyword_prediction(method: str) -> Column:
    match = col("keyword_match")
    confidence = when(match.isNull(), DEFAULT_CONFIDENCE).otherwise(KEYWORD_CONFIDENCE)
    return _answer(coalesce(match, lit(DEFAULT_CATEGORY)), confidence, method)


def _with_prediction(
    df: DataFrame, keep_cols: list[str], prediction: Column
) -> DataFrame:
    return df.select(*keep_cols, prediction.alias("_answer")).select(
        *keep_cols, "_answer.*"
    )


def classify_by_keywords(feedback: DataFrame) -> DataFrame:
    """Add category, confidence, method and accessibility flag using only the keyword rules."""
    prediction = _keyword_prediction("keyword_fallback")
    return _with_prediction(with_keyword_match(feedback), feedback.columns, prediction)


def classify_hybrid(
    feedback: DataFrame,
    scorer: zero_shot.Scorer,
    prompts: zero_shot.Prompts = zero_shot.Prompts(),
    min_confidence: float = MIN_MODEL_CONFIDENCE,
) -> DataFrame:
    """Classify with a zero-shot scorer, falling back to keyword rules below ``min_confidence``.

    Accessibility issues are rare and costly to miss, so comments matching an accessibility keyword
    are classified by rule in a separate branch that bypasses the scorer.
    """
    lowered = _lowered(feedback)
    is_accessibility = _matches_keywords(ACCESSIBILITY_CATEGORY)
    rule_prediction = _answer(
        lit(ACCESSIBILITY_CATEGORY),
        lit(ACCESSIBILITY_RULE_CONFIDENCE),
        "hybrid_accessibility_gate",
    )
    rule_matches = _with_prediction(
        lowered.filter(is_accessibility), feedback.columns, rule_prediction
    )

    scored = zero_shot.classify(
        lowered.filter(~is_accessibility).drop("_lowered"), scorer, prompts
    )
    confidence = col("confidence_score")
    prediction = when(
        confidence >= min_confidence,
        _answer(col("predicted_category"), confidence, BY_SCORER),
    ).otherwise(_keyword_prediction(UNSURE))
    return rule_matches.unionByName(
        _with_prediction(with_keyword_match(scored), feedback.columns, prediction)
    )


def method_counts(classified: DataFrame) -> DataFrame:
    """Count comments per classification method."""
    return classified.groupBy("classification_method").agg(
        count("*").alias("n_feedback")
    )


def _aggregate_course_weeks(
    df: DataFrame, n_comments: Column, n_flags: Column, confidence_sum: Column
) -> DataFrame:
    return df.groupBy(*COURSE_WEEK_KEY).agg(
        n_comments.alias("n_feedback"),
        n_flags.alias("n_accessibility_flags"),
        (confidence_sum / n_comments).alias("avg_confidence"),
        rounded_ratio(n_flags, n_comments).alias("flag_rate"),
    )


def accessibility_by_course_week(classified: DataFrame) -> DataFrame:
    """Compute comment and flag counts, mean confidence and flag rate per non-null course-week."""
    valid_df = classified.dropna(subset=list(COURSE_WEEK_KEY))
    n_flags = F.sum("accessibility_flag")
    return _aggregate_course_weeks(
        valid_df, count("*"), n_flags, F.sum("confidence_score")
    )


def merge_course_weeks(partials: DataFrame) -> DataFrame:
    """Merge partial ``accessibility_by_course_week`` aggregates from disjoint sets of comments."""
    confidence_sum = F.sum(col("avg_confidence") * col("n_feedback"))
    return _aggregate_course_weeks(
        partials, F.sum("n_feedback"), F.sum("n_accessibility_flags"), confidence_sum
    )
