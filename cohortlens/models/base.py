"""The risk model base class, with constant and linear implementations."""

from abc import abstractmethod
from collections.abc import Sequence

from pyspark.ml import Transformer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from cohortlens.functions.numeric import sigmoid
from cohortlens.models.encoding import Encoding
from cohortlens.sources.schemas import require_columns
from cohortlens.spec import RISK, FeatureDefinition


class RiskModel(Transformer):
    """A fitted model with its preprocessing. As a pipeline stage it adds ``risk_probability``."""

    trained_on = FeatureDefinition()

    @property
    @abstractmethod
    def input_columns(self) -> list[str]:
        """The feature columns required by the model."""

    @abstractmethod
    def risk(self) -> Column:
        """Return the probability of an at-risk outcome as an expression over the input columns."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_columns(dataset.columns, self.input_columns, "the table to score")
        return dataset.withColumn(RISK, self.risk())


class ConstantModel(RiskModel):
    """Baseline model that predicts the same risk for every row."""

    input_columns = ()

    def __init__(self, value: float = 0.0):
        super().__init__()
        self.value = value

    def risk(self) -> Column:
        return lit(float(self.value))


class LinearModel(RiskModel):
    """Logistic regression model with one coefficient per encoded feature."""

    def __init__(
        self, encoding: Encoding, coefficients: Sequence[float], intercept: float
    ):
        super().__init__()
        self.encoding = encoding
        self.coefficients = [float(coefficient) for coefficient in coefficients]
        self.intercept = float(intercept)

    @property
    def input_columns(self) -> list[str]:
        return self.encoding.source_columns

    def risk(self) -> Column:
        return sigmoid(self.encoding.weighted_sum(self.coefficients) + self.intercept)
