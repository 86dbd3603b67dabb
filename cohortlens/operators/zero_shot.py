"""Zero-shot classification: pick the label whose description a text entails most strongly."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_max,
    array_position,
    col,
    concat,
    element_at,
    exp,
    forall,
    get,
    lit,
    pandas_udf,
    size,
    when,
)

from cohortlens.functions.numeric import round_half_even
from cohortlens.functions.text import distinct_words, null_to_empty, string_array

# Maps a premise column to an array of entailment logits, one per hypothesis.
Scorer = Callable[[Column, Sequence[str]], Column]

# Maps equal-length lists of premises and hypotheses to one entailment logit per pair.
PairScorer = Callable[[list[str], list[str]], Sequence[float]]

# Feedback category descriptions and the prompt templates for premises and hypotheses.
CATEGORY_DESCRIPTIONS = {
    "accessibility_issue": (
        "barriers for learners with disabilities such as screen readers, captions, transcripts, "
        "contrast, or assistive technology"
    ),
    "content_quality": "unclear or poor course materials, explanations, or teaching quality",
    "pacing": "the course pace, workload, or deadlines feel too fast, rushed, or overwhelming",
    "technical_issue": (
        "platform or system failures such as login problems, uploads, crashes, or website outages"
    ),
    "positive": "the student is praising or expressing satisfaction with the course",
}
PREMISE_PREFIX = "Online course student feedback: "
HYPOTHESIS_TEMPLATE = "This student course feedback is about {}."


@dataclass(frozen=True)
class Prompts:
    """The candidate labels, premise prefix and hypothesis template used to build scorer inputs."""

    labels: Mapping[str, str] = field(default_factory=CATEGORY_DESCRIPTIONS.copy)
    prefix: str = PREMISE_PREFIX
    template: str = HYPOTHESIS_TEMPLATE

    @property
    def hypotheses(self) -> list[str]:
        """One hypothesis per label, in label order."""
        return [
            self.template.format(description) for description in self.labels.values()
        ]


def word_overlap(premise: Column, hypotheses: Sequence[str]) -> Column:
    """Score hypotheses without a model, using the number of distinct shared words as the logit."""
    words = distinct_words(premise)
    overlaps = (
        array_intersect(words, distinct_words(lit(text))) for text in hypotheses
    )
    return array(*(size(overlap).cast("double") for overlap in overlaps))


def python_scorer(load_scorer: Callable[[], PairScorer]) -> Scorer:
    """Wrap a Python pair scorer in a batched pandas UDF. ``load_scorer`` runs once per task."""

    def scorer(premise: Column, hypotheses: Sequence[str]) -> Column:
        @pandas_udf("array<double>")
        def logits(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            score_pairs = load_scorer()
            for batch in batches:
                premises = batch.tolist()
                columns = [
                    score_pairs(premises, [text] * len(premises)) for text in hypotheses
                ]
                yield pd.Series(list(np.column_stack(columns).astype(float)))

        return logits(premise)

    return scorer


def classify(
    df: DataFrame,
    scorer: Scorer,
    prompts: Prompts = Prompts(),
    text_column: str = "feedback_text",
) -> DataFrame:
    """Add ``predicted_category`` (the top label) and ``confidence_score`` (softmax probability).

    Ties go to the first label, and the probability is rounded to four decimal places. Both columns
    are null unless the scorer returns exactly one finite logit per label.
    """
    premise = concat(lit(prompts.prefix), null_to_empty(text_column))
    logits = col("_logits")
    all_finite = forall(logits, lambda logit: F.abs(logit) < float("inf"))
    max_logit = when(
        all_finite & (size(logits) == len(prompts.labels)), array_max(logits)
    )
    scored = df.withColumn("_logits", scorer(premise, prompts.hypotheses)).withColumn(
        "_best", max_logit
    )
    max_logit = col("_best")
    top_label = element_at(
        string_array(prompts.labels), array_position(logits, max_logit).cast("int")
    )
    confidence = 1 / sum(
        exp(get(logits, i) - max_logit) for i in range(len(prompts.labels))
    )
    predictions = {
        "predicted_category": top_label,
        "confidence_score": round_half_even(confidence, 4),
    }
    return scored.withColumns(predictions).drop("_logits", "_best")
