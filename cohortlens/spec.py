"""Definitions shared by all jobs: keys, model inputs, cutoffs and risk tiers.

An *enrollment* is one student in one presentation (term) of a module (course). Days count from
the start of the presentation and can be negative.
"""

from typing import NamedTuple

KEY = ("code_module", "code_presentation", "id_student")
LABEL = "at_risk"
RISK = "risk_probability"

# Valid final results, and the subset labeled as at risk.
KNOWN_RESULTS = ("Withdrawn", "Fail", "Pass", "Distinction")
AT_RISK_RESULTS = ("Withdrawn", "Fail")

# Student attributes available at enrollment time.
DEMOGRAPHICS = (
    "gender",
    "region",
    "highest_education",
    "imd_band",
    "age_band",
    "num_of_prev_attempts",
    "studied_credits",
    "disability",
)

# Risk model inputs, in encoding order.
CATEGORICAL_INPUTS = (
    "gender",
    "region",
    "highest_education",
    "imd_band",
    "age_band",
    "disability",
)
NUMERIC_INPUTS = (
    "num_of_prev_attempts",
    "studied_credits",
    "early_clicks",
    "early_active_days",
    "early_unique_resources",
    "days_since_last_login",
    "vle_diversity",
    "early_mean_score",
    "early_n_assessments",
    "early_late_count",
    "early_submissions",
    "early_submit_mean_score",
)
MODEL_INPUTS = CATEGORICAL_INPUTS + NUMERIC_INPUTS

# Model inputs that an advisor's intervention can change.
ACTIONABLE_INPUTS = (
    "early_clicks",
    "early_active_days",
    "early_unique_resources",
    "vle_diversity",
    "early_submissions",
    "early_n_assessments",
    "early_mean_score",
    "early_submit_mean_score",
    "days_since_last_login",
)

# The last day of the early window, and the last day of each week within it.
EARLY_CUTOFF = 21
WEEKLY_CUTOFFS = (7, 14, 21)

# Minimum risk probability for the high tier, the medium tier and an at-risk prediction.
HIGH_RISK = 0.6
MEDIUM_RISK = 0.4
DECISION_THRESHOLD = 0.5

SEED = 42


class FeatureDefinition(NamedTuple):
    """Early feature settings. A model is only valid for the definition it was trained on."""

    cutoff: int = EARLY_CUTOFF
    leak_free: bool = False

    @property
    def weekly_cutoffs(self) -> tuple[int, ...]:
        """The last day of each week before the cutoff, followed by the cutoff itself."""
        return (*range(7, self.cutoff, 7), self.cutoff)

    def __str__(self) -> str:
        return f"{'leak-free' if self.leak_free else 'default'} features up to day {self.cutoff}"
