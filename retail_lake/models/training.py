"""Helpers to fit a model on the training set, save it, and score with the saved model."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, isnotnull, lit

from retail_lake.functions.numbers import or_zero
from retail_lake.functions.times import day_of
from retail_lake.operators.lineage import materialize

log = logging.getLogger(__name__)

# Rows on or after this date are held out for testing.
TEST_FROM = date(2024, 3, 1)


def held_out(timestamp_col: str, test_from: date = TEST_FROM) -> Column:
    """Build the ``is_test`` flag: true for timestamps on or after ``test_from``, false for earlier or null ones."""
    return coalesce(day_of(timestamp_col) >= test_from, lit(False)).alias("is_test")


def numeric_features(*columns: Column) -> Column:
    """Build the ``features`` vector, with missing-value indicators so a linear model can learn the effect of nulls."""
    values = [column.cast("double") for column in columns]
    null_indicators = (value.isNull().cast("double") for value in values)
    return array_to_vector(array(*map(or_zero, values), *null_indicators)).alias(
        "features"
    )


def positive_probability() -> Column:
    """Return a classifier's predicted probability of the positive class (label 1)."""
    return vector_to_array(col("probability"))[1]


@dataclass(frozen=True)
class EstimatorSpec:
    """Defines how to train and score a model. Examples need ``is_test``, ``label`` and the stages' input columns."""

    stages: Callable[[], list[Estimator]]
    prediction: Callable[[], Column]
    """Builds the prediction from the output columns of the fitted stages."""
    from_label: Callable[[Column], Column] = lambda label: label
    """Converts a label to the scale of the prediction."""

    def fit(self, examples: DataFrame, model_dir: str) -> None:
        """Fit on the labelled training rows and save the model to ``model_dir``, which must not already exist."""
        Pipeline(stages=self.stages()).fit(_filter_training_rows(examples)).save(
            model_dir
        )

    def score(self, examples: DataFrame, model_dir: str, output_col: str) -> DataFrame:
        """Add the saved model's prediction as ``output_col``. Labels are not required."""
        scored = PipelineModel.load(model_dir).transform(examples)
        return scored.select(*examples.columns, self.prediction().alias(output_col))

    def fit_and_score(
        self, examples: DataFrame, model_dir: str, output_col: str
    ) -> DataFrame:
        """Fit and score. If all training labels are equal, predict that constant, or 0 if there are none."""
        examples = materialize(examples)
        min_label, max_label = (
            _filter_training_rows(examples).agg(F.min("label"), F.max("label")).first()
        )
        if min_label == max_label:
            log.warning(
                "Nothing to learn for '%s' from the training rows; it is constant.",
                output_col,
            )
            return examples.withColumn(
                output_col, self.from_label(lit(min_label or 0.0))
            )
        self.fit(examples, model_dir)
        return self.score(examples, model_dir, output_col)


def _filter_training_rows(examples: DataFrame) -> DataFrame:
    return examples.filter(~col("is_test") & isnotnull("label"))
