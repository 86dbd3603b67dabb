"""Feature encoding: one-hot encoding for categories and median imputation for numeric columns.

Null is treated as its own category, while unseen values encode as all zeros. A custom encoder is
needed because Spark ML's ``StringIndexer`` cannot distinguish the two and its ``Imputer`` only
approximates medians.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    get,
    lit,
    try_divide,
    when,
)

from cohortlens.execution import collect_bounded, run_concurrently
from cohortlens.functions.numeric import sql_double
from cohortlens.functions.text import sql_string, string_array
from cohortlens.operators import quantiles
from cohortlens.spec import CATEGORICAL_INPUTS, KEY, LABEL, NUMERIC_INPUTS

MAX_ENCODED_INPUTS = 4096
NULL_CATEGORY_NAME = "nan"


class EncodedInput(NamedTuple):
    """A single encoded feature: a one-hot indicator or an imputed numeric column."""

    feature: str
    source_column: str
    is_indicator: bool
    category: str | None = None
    fill_value: float = 0.0

    def sql(self) -> str:
        """Return the SQL expression that computes this feature from its source column."""
        column = f"`{self.source_column.replace('`', '``')}`"
        if self.is_indicator:
            return f"double({column} <=> {sql_string(self.category)})"
        fill_sql = sql_double(self.fill_value)
        return f"coalesce(nanvl(double({column}), {fill_sql}), {fill_sql})"


@dataclass(frozen=True)
class Encoding:
    """The ordered list of a model's encoded features."""

    inputs: Sequence[EncodedInput]

    @property
    def names(self) -> list[str]:
        """The feature names."""
        return [item.feature for item in self.inputs]

    @property
    def source_columns(self) -> list[str]:
        """The distinct columns from which the features are derived."""
        return list(dict.fromkeys(item.source_column for item in self.inputs))

    def values(self) -> Column:
        """Return each row's features as an array of non-null doubles."""
        return expr(f"array({', '.join(item.sql() for item in self.inputs)})")

    def weighted_sum(self, weights: Sequence[float]) -> Column:
        """Return the dot product of each row's features and ``weights``."""
        pairs = zip(self.inputs, weights, strict=True)
        return expr(
            " + ".join(f"{item.sql()} * {sql_double(weight)}" for item, weight in pairs)
        )


def fit_indicators(
    df: DataFrame, categorical_cols: Sequence[str] = CATEGORICAL_INPUTS
) -> list[EncodedInput]:
    """Return one indicator per observed category, ordered by column, then value, nulls last."""
    categories_df = df.unpivot(
        [], list(categorical_cols), "source_column", "category"
    ).distinct()
    categories = collect_bounded(categories_df, MAX_ENCODED_INPUTS, "categories")
    categories.sort(
        key=lambda row: (categorical_cols.index(row[0]), row[1] is None, row[1])
    )
    return [
        EncodedInput(
            f"{name}_{NULL_CATEGORY_NAME if value is None else value}",
            name,
            True,
            value,
        )
        for name, value in categories
    ]


def build_feature_list(
    df: DataFrame,
    categorical_cols: Sequence[str] = CATEGORICAL_INPUTS,
    numeric_cols: Sequence[str] = NUMERIC_INPUTS,
) -> DataFrame:
    """List the encoded features with zero-based indices: indicators, then numeric features."""
    inputs = fit_indicators(df, categorical_cols) + [
        EncodedInput(n, n, False) for n in numeric_cols
    ]
    features_pdf = pd.DataFrame(inputs)[["feature", "source_column", "category"]]
    features_pdf = features_pdf.reset_index(names="feature_index")
    schema = "feature_index int, feature string, source_column string, category string"
    return df.sparkSession.createDataFrame(pa.Table.from_pandas(features_pdf), schema)


def _deduplicate_names(inputs: Sequence[EncodedInput]) -> list[EncodedInput]:
    """Make feature names unique by appending underscores.

    Tree models reference features by name, and a literal 'nan' category would collide with null.
    """
    inputs_by_name: dict[str, EncodedInput] = {}
    for item in inputs:
        while item.feature in inputs_by_name:
            item = item._replace(feature=f"{item.feature}_")
        inputs_by_name[item.feature] = item
    return list(inputs_by_name.values())


def fit_encoding(
    df: DataFrame,
    categorical_cols: Sequence[str] = CATEGORICAL_INPUTS,
    numeric_cols: Sequence[str] = NUMERIC_INPUTS,
) -> Encoding:
    """Fit one-hot categories and imputation medians. Columns with no values are imputed with 0."""
    indicators, medians = run_concurrently(
        df.sparkSession,
        [
            lambda: fit_indicators(df, categorical_cols),
            lambda: quantiles.medians(df, numeric_cols),
        ],
    )
    numeric_inputs = (
        EncodedInput(name, name, False, None, medians[name] or 0.0)
        for name in numeric_cols
    )
    return Encoding(_deduplicate_names([*indicators, *numeric_inputs]))


def active_indicators(df: DataFrame, indicators: Sequence[EncodedInput]) -> DataFrame:
    """Return the sparse one-hot encoding: the active indicator per enrollment and column."""
    encoding = Encoding(indicators)

    def get_active_index(column: str) -> Column:
        cases = (
            f"WHEN {item.sql()} = 1 THEN {index}"
            for index, item in enumerate(indicators)
            if item.source_column == column
        )
        return expr(
            f"CASE {' '.join(cases)} WHEN true THEN CAST(NULL AS INT) END"
        ).alias(column)

    return (
        df.select(*KEY, *map(get_active_index, CATEGORICAL_INPUTS))
        .unpivot(list(KEY), list(CATEGORICAL_INPUTS), "source_column", "feature_index")
        .withColumn("feature", get(string_array(encoding.names), "feature_index"))
    )


def impute(df: DataFrame, medians: Mapping[str, float | None]) -> DataFrame:
    """Cast the given columns to double and fill nulls with their median, unless it is None."""
    imputed_cols = {
        c: coalesce(col(c).cast("double"), lit(m)) for c, m in medians.items()
    }
    return df.withColumns(imputed_cols)


class ClassSizes(NamedTuple):
    """Row counts for the two outcome classes, with weights to correct class imbalance."""

    at_risk: int
    others: int

    @classmethod
    def of(cls, df: DataFrame) -> "ClassSizes":
        """Count the rows in each class."""
        return cls(
            *df.agg(count_if(col(LABEL) == 1), count_if(col(LABEL) == 0)).first()
        )

    @property
    def total(self) -> int:
        """The total row count."""
        return self.at_risk + self.others

    def balanced_weight(self) -> Column:
        """Return sample weights that sum to half the total row count in each class."""
        class_size = when(col(LABEL) == 1, self.at_risk).otherwise(self.others)
        return try_divide(lit(self.total), class_size * 2.0)

    def boosting_weight(self) -> Column:
        """Return sample weights: the negative-to-positive ratio for at-risk rows, otherwise 1."""
        pos_weight = try_divide(lit(self.others), lit(self.at_risk))
        return when(col(LABEL) == 1, pos_weight).otherwise(1.0)
