"""Publish the denormalized tables used by the dashboard."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, zeroifnull

from cohortlens.jobs.workspace import CLASSIFIED_FEEDBACK, OVERVIEW, Workspace
from cohortlens.models.store import DEPLOYED, feature_definition, load_model
from cohortlens.models.training import FOREST
from cohortlens.models.trees import TreeModel
from cohortlens.operators import dashboard, explanations
from cohortlens.operators.scoring import score

# Column summed for each table's control total in the manifest, used to reconcile dashboard imports.
CONTROL_COLUMNS = {
    "student_risk_full": "risk_probability",
    "risk_by_module": "n_high_risk",
    "risk_by_presentation": "pct_high_risk",
    "shap_drivers": "mean_abs_shap",
    "accessibility_heatmap": "n_accessibility_flags",
    "feedback_themes": "n_feedback",
    OVERVIEW: "n_feedback",
}


def publish_summaries(
    workspace: Workspace, scored: DataFrame, classified: DataFrame
) -> dict[str, DataFrame]:
    """Publish the five risk and feedback summaries and return the published tables."""
    tables = workspace.publish_all(
        {
            "risk_by_module": dashboard.risk_by_module(scored),
            "risk_by_presentation": dashboard.risk_by_presentation(scored),
            "accessibility_heatmap": dashboard.accessibility_heatmap(classified),
            "feedback_themes": dashboard.feedback_themes(classified),
        }
    )
    overview = dashboard.module_risk_accessibility(
        tables["risk_by_module"], tables["accessibility_heatmap"]
    )
    return {**tables, OVERVIEW: workspace.publish(OVERVIEW, overview)}


def _build_manifest(tables: Mapping[str, DataFrame]) -> DataFrame:
    entries = (
        df.agg(
            lit(name).alias("table_name"),
            count("*").alias("n_rows"),
            lit(len(df.columns)).alias("n_columns"),
            zeroifnull(F.sum(CONTROL_COLUMNS[name]))
            .cast("double")
            .alias("control_total"),
        )
        for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, entries)


def publish_dashboard(
    spark: SparkSession, output_dir: str, model_dir: str, model_name: str = DEPLOYED
) -> DataFrame:
    """Publish the seven dashboard tables and return a manifest computed from the written data.

    The features and classified feedback must already exist in the output directory. For non-tree
    models, such as linear or calibrated ones, SHAP drivers come from the saved random forest.
    """
    workspace = Workspace(spark, output_dir)
    features = workspace.read_features(feature_definition(spark, model_dir, model_name))
    classified = workspace.read(CLASSIFIED_FEEDBACK)
    model = load_model(spark, model_dir, model_name)
    tree_model = (
        model if isinstance(model, TreeModel) else load_model(spark, model_dir, FOREST)
    )
    explained = explanations.explain(
        workspace.read_features(tree_model.trained_on), tree_model
    )
    tables = workspace.publish_all(
        {
            "student_risk_full": dashboard.student_risk(score(features, model)),
            "shap_drivers": explanations.rank_drivers(explained, tree_model),
        }
    )
    return _build_manifest(
        tables | publish_summaries(workspace, tables["student_risk_full"], classified)
    )
