"""Score toxicity by comparing a text's likelihood under toxic and non-toxic language models."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, exp, lit, pmod

from retail_lake.llm import corpus
from retail_lake.llm.kneser_ney import ClassModels, count_ngrams, fit_class_models
from retail_lake.llm.near_duplicates import group_near_duplicates

CALIBRATION_MODULUS = 4
NEWTON_ITERATIONS = 50
RIDGE_PENALTY = 1e-6


@dataclass(frozen=True)
class ToxicityModel:
    """The two language models, and the Platt scaling that maps their per-word log-likelihood ratio to a probability."""

    models: ClassModels
    slope: float
    intercept: float


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, order: int = 6, sample_rows: int = 200_000
) -> ToxicityModel:
    """Train on the full text of at most ``sample_rows`` documents that have a ``toxic`` value (1 or 0) in ``labels``.

    Exact and near duplicates are deduplicated so that a frequently repeated text does not bias its class model.
    Scores are calibrated on a 25% holdout, using models trained on the rest. The final models use both splits.

    Null labels and labels with no matching document are ignored, and conflicting labels resolve to toxic. With no
    labels every score is 0.5, and with only one class all scores are equal.
    """
    doc_labels = labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("boolean")).alias("label")
    )
    doc_labels = corpus.bounded_sample(doc_labels.dropna(), "doc_id", sample_rows)
    texts = corpus.select_texts(corpus.deduplicate_by_id(docs))

    labelled = corpus.checkpoint_rows(texts.join(broadcast(doc_labels), "doc_id"))
    duplicate_groups = group_near_duplicates(labelled).join(
        broadcast(doc_labels), "doc_id"
    )
    representatives = corpus.checkpoint_rows(
        duplicate_groups.groupBy("component_id", "label").agg(
            F.min("doc_id").alias("doc_id")
        )
    )
    # The sample was drawn with xxhash64, so use a different hash to keep the split independent.
    is_holdout = pmod(F.hash("component_id"), lit(CALIBRATION_MODULUS)) == 0
    texts = corpus.select_texts(labelled)
    train_texts, holdout_texts = (
        texts.join(broadcast(representatives.filter(condition)), "doc_id")
        for condition in (~is_holdout, is_holdout)
    )

    train_counts = count_ngrams(train_texts, order)
    ratios = fit_class_models(train_counts, order).log_ratios(holdout_texts)
    calibration_data = (
        ratios.join(broadcast(representatives), "doc_id").toArrow().sort_by("doc_id")
    )
    models = fit_class_models(
        train_counts.union(count_ngrams(holdout_texts, order)), order
    )
    return ToxicityModel(
        models,
        *_fit_platt_scaling(
            calibration_data["ratio"].to_numpy(), calibration_data["label"].to_numpy()
        ),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each ``doc_id`` with its per-word log-likelihood ``ratio`` and a toxicity ``score`` from 0 to 1.

    Scores depend only on the text, so identical texts score the same. Null texts and texts with no words have a ratio
    of 0, and long texts are never truncated. Rows with a null id are dropped, rows are deduplicated by id, and empty
    input gives empty output. Other columns are ignored.
    """
    ratios = model.models.log_ratios(
        corpus.select_texts(corpus.deduplicate_by_id(docs))
    )
    return ratios.withColumn(
        "score", 1 / (1 + exp(-model.slope * col("ratio") - model.intercept))
    )


def _fit_platt_scaling(ratios: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a sigmoid to smoothed labels (Platt, 1999) with Newton's method and return its slope and intercept."""
    targets = np.where(labels, 1 - 1 / (labels.sum() + 2), 1 / ((~labels).sum() + 2))
    features, weights = np.column_stack((ratios, np.ones(len(ratios)))), np.zeros(2)

    def log_loss(candidate_weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, features @ candidate_weights)
            - targets * (features @ candidate_weights)
        ).sum()

    for _ in range(NEWTON_ITERATIONS):
        probabilities = (1 + np.tanh(features @ weights / 2)) / 2
        hessian = (
            features.T * probabilities * (1 - probabilities)
        ) @ features + RIDGE_PENALTY * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (targets - probabilities))
        weights = min(
            (weights + step / 2**halvings for halvings in range(8)), key=log_loss
        )
    return float(weights[0]), float(weights[1])
