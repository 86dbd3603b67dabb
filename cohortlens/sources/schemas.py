"""Explicit schemas for the tables that jobs read. Schemas are never inferred."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from cohortlens.errors import SchemaError
from cohortlens.spec import DEMOGRAPHICS

Schema = Mapping[str, str]

ENROLLMENT_KEY = {
    "code_module": "string",
    "code_presentation": "string",
    "id_student": "bigint",
}

STUDENT_INFO = {
    **ENROLLMENT_KEY,
    "gender": "string",
    "region": "string",
    "highest_education": "string",
    "imd_band": "string",
    "age_band": "string",
    "num_of_prev_attempts": "int",
    "studied_credits": "int",
    "disability": "string",
    "final_result": "string",
}

CLICKS = {**ENROLLMENT_KEY, "id_site": "bigint", "date": "int", "sum_click": "int"}

FEEDBACK = {
    "feedback_id": "bigint",
    "student_id": "bigint",
    "course_id": "string",
    "week": "int",
    "feedback_text": "string",
    "true_label": "string",
}

INPUT_TABLES: Mapping[str, Schema] = {
    "student_info": STUDENT_INFO,
    "student_vle": {**CLICKS, "load_day": "int"},
    "vle": {"id_site": "bigint", "activity_type": "string"},
    "assessments": {
        "id_assessment": "bigint",
        "code_module": "string",
        "code_presentation": "string",
        "date": "int",
    },
    "student_assessment": {
        "id_assessment": "bigint",
        "id_student": "bigint",
        "date_submitted": "int",
        "score": "double",
        "load_day": "int",
    },
    "feedback": FEEDBACK,
    "vle_exports": {"file_id": "bigint", "csv_text": "string"},
    "advisor_requests": {
        "request_id": "bigint",
        "id_student": "bigint",
        "code_module": "string",
        "code_presentation": "string",
        "scenario_name": "string",
    },
    "scenarios": {
        "scenario_name": "string",
        "feature": "string",
        "new_value": "double",
    },
    "model_inputs": {
        "feature": "string",
        "source_column": "string",
        "is_indicator": "boolean",
        "category": "string",
        "fill_value": "double",
    },
    "model_nodes": {
        "node_id": "bigint",
        "model_name": "string",
        "tree_no": "int",
        "node_depth": "int",
        "is_leaf": "boolean",
        "feature": "string",
        "threshold": "double",
        "left_id": "bigint",
        "right_id": "bigint",
        "cover": "double",
        "leaf_value": "double",
    },
}

# The five raw learning platform exports from which all features are built.
RAW_TABLES = ("student_info", "student_vle", "vle", "assessments", "student_assessment")

CLICK_FEATURES = {
    "early_clicks": "bigint",
    "early_active_days": "bigint",
    "early_first_activity": "int",
    "early_last_activity": "int",
    "early_unique_resources": "bigint",
    "days_since_last_login": "int",
    "vle_diversity": "bigint",
}

SUBMISSION_FEATURES = {
    "early_mean_score": "double",
    "early_n_assessments": "bigint",
    "early_late_count": "bigint",
    "early_submissions": "bigint",
    "early_submit_mean_score": "double",
}

ACTIVITY_FEATURES = {**CLICK_FEATURES, **SUBMISSION_FEATURES}

EARLY_FEATURES = {
    **ENROLLMENT_KEY,
    "final_result": "string",
    "at_risk": "int",
    **{column: STUDENT_INFO[column] for column in DEMOGRAPHICS},
    **ACTIVITY_FEATURES,
}

SCORED_COHORT = {
    **ENROLLMENT_KEY,
    "final_result": "string",
    "at_risk": "int",
    "risk_probability": "double",
    "risk_tier": "string",
    "predicted_at_risk": "int",
}

CLASSIFIED_FEEDBACK = {
    **FEEDBACK,
    "predicted_category": "string",
    "confidence_score": "double",
    "classification_method": "string",
    "accessibility_flag": "int",
}

MODULE_OVERVIEW = {
    "code_module": "string",
    "n_students": "bigint",
    "n_high_risk": "bigint",
    "n_medium_risk": "bigint",
    "n_low_risk": "bigint",
    "avg_risk_probability": "double",
    "actual_at_risk_rate": "double",
    "pct_high_risk": "double",
    "pct_medium_risk": "double",
    "pct_low_risk": "double",
    "n_feedback": "bigint",
    "n_accessibility_flags": "bigint",
    "avg_accessibility_flag_rate": "double",
    "accessibility_flag_rate": "double",
}


def ddl(schema: Schema) -> str:
    """Format the schema as a DDL string for Spark readers."""
    return ", ".join(
        f"`{name.replace('`', '``')}` {dtype}" for name, dtype in schema.items()
    )


def empty_table(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], ddl(schema)).limit(0)


def require_columns(
    available: Iterable[str], required: Iterable[str], input_name: str
) -> None:
    """Raise ``SchemaError`` listing any required columns that are missing from the input."""
    available = set(available)
    missing = [column for column in required if column not in available]
    if missing:
        raise SchemaError(f"{input_name} lacks the column(s) {', '.join(missing)}")


def conform_to_schema(df: DataFrame, schema: Schema, input_name: str) -> DataFrame:
    """Select the schema's columns by name, in schema order, and cast them to the declared types."""
    if df.dtypes == list(schema.items()):
        return df
    require_columns(df.columns, schema, input_name)
    return df.select(
        *(df[name].cast(dtype).alias(name) for name, dtype in schema.items())
    )
