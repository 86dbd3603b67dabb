"""A feedback classifier learned from hand-labelled comments, for use without a language model."""

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, array_position, col, get

from cohortlens.execution import collect_bounded
from cohortlens.functions.text import null_to_empty, string_array
from cohortlens.operators.feedback import with_keyword_match

# Terms are hashed, so the model's size does not depend on the vocabulary of the comments.
TERM_BUCKETS = 2**16
MAX_LABELS = 256


def _with_text_inputs(feedback: DataFrame) -> DataFrame:
    return with_keyword_match(feedback).withColumn(
        "_text", null_to_empty("feedback_text")
    )


@dataclass(frozen=True)
class TextClassifier:
    """A fitted pipeline and its labels, ordered by class index."""

    labels: list[str]
    pipeline: PipelineModel

    def classify(self, feedback: DataFrame) -> DataFrame:
        """Add ``predicted_category`` and its probability as ``confidence_score``."""
        category = get(string_array(self.labels), col("prediction").cast("int"))
        return self.pipeline.transform(_with_text_inputs(feedback)).select(
            *feedback.columns,
            category.alias("predicted_category"),
            array_max(vector_to_array("probability")).alias("confidence_score"),
        )


def fit_text_classifier(
    labelled_df: DataFrame, label_col: str = "true_label"
) -> TextClassifier:
    """Fit naive Bayes in a single pass on unigrams, bigrams and the keyword rule match."""
    label_rows = collect_bounded(
        labelled_df.select(label_col).distinct(), MAX_LABELS, "feedback labels"
    )
    labels = sorted(name for (name,) in label_rows)
    if not labels:
        raise ValueError("training a feedback classifier needs hand-labelled comments")
    terms_expr = (
        "concat(_words, _pairs, array(concat_ws(':', 'keywords:', keyword_match)))"
    )
    pipeline = Pipeline(
        stages=[
            RegexTokenizer(
                inputCol="_text", outputCol="_words", pattern=r"\p{L}+", gaps=False
            ),
            NGram(inputCol="_words", outputCol="_pairs", n=2),
            SQLTransformer(statement=f"SELECT *, {terms_expr} AS _terms FROM __THIS__"),
            HashingTF(
                inputCol="_terms",
                outputCol="_seen",
                numFeatures=TERM_BUCKETS,
                binary=True,
            ),
            NaiveBayes(featuresCol="_seen", labelCol="_class", smoothing=0.1),
        ]
    )
    class_idx = array_position(string_array(labels), col(label_col)) - 1
    return TextClassifier(
        labels,
        pipeline.fit(_with_text_inputs(labelled_df).withColumn("_class", class_idx)),
    )
