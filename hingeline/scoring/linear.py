"""Scoring for linear models stored as ``(model, family, intercept, scales, coefs)``.

``coefs`` apply to the features divided by ``scales``; a scale of 0 marks a constant feature.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import batched

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, expr, lit, when

from hingeline.functions.losses import SCORE_DECIMALS, predicted_class, sigmoid
from hingeline.functions.matrices import round_to_decimals
from hingeline.operators.candidates import (
    CandidateAreas,
    candidate_roc_areas,
    candidate_scores,
)
from hingeline.operators.distribution import (
    RowBounds,
    limit_partition_size,
    cross_join_entries,
)
from hingeline.sources.tables import create_local_dataframe

LINEAR_MODEL_SCHEMA = "model string, family string, intercept double, scales array<double>, coefs array<double>"
ABLATED_MODELS_PER_PASS = 16


def add_weight_columns(models: DataFrame, width: int) -> DataFrame:
    """Replace ``scales`` and ``coefs`` with per-feature weight columns for :func:`linear_score`.

    Dividing once per model also keeps the per-row code short enough for the JVM to compile it.
    """
    weight_exprs = (
        f"if(scales[{i}] = 0, 0D, coefs[{i}] / scales[{i}]) AS _w{i}"
        for i in range(width)
    )
    return models.selectExpr("*", *weight_exprs).drop("scales", "coefs")


def linear_score(width: int) -> Column:
    """Return the score of ``x`` using the row's weights and intercept, or null if ``x`` is null."""
    return expr(
        f"intercept + ({' + '.join(f'get(x, {i}) * _w{i}' for i in range(width))})"
    )


def score_linear(points: DataFrame, models: DataFrame, width: int) -> DataFrame:
    """Replace ``x`` with ``(model, family, score, probability, prediction)`` for every model.

    ``probability`` is null unless the family is ``logistic``. Scoring runs entirely in generated
    JVM code, and ``points`` may be a streaming DataFrame.
    """
    score = col("score")
    scored = cross_join_entries(points, add_weight_columns(models, width)).select(
        *points.drop("x").columns, "model", "family", linear_score(width).alias("score")
    )
    return scored.withColumns(
        {
            "probability": when(col("family") == "logistic", sigmoid(score)),
            "prediction": predicted_class(score),
        }
    )


def unscale_weights(coefs: Sequence[float], scales: Sequence[float]) -> np.ndarray:
    """Convert coefficients to the equivalent weights for unscaled features."""
    scales = np.asarray(scales)
    return np.divide(coefs, scales, out=np.zeros(len(scales)), where=scales != 0)


def compute_score_matrix(
    x: np.ndarray, weights: np.ndarray, intercepts: np.ndarray
) -> np.ndarray:
    """Compute a score matrix with one column per row of ``weights``.

    Unlike a BLAS product, ``einsum`` evaluates every row the same way, so identical rows get
    identical scores.
    """
    return np.einsum("nd,kd->nk", x, weights) + intercepts


def build_ablation_report(
    points: DataFrame, models: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Report each model's ROC AUC with one feature removed at a time.

    Output columns are ``(model, feature, base_roc, ablated_roc)``. Models are not refitted. All
    variants of a batch of models are scored in one pass over ``points``.
    """
    points = points.select("x", "y")
    bounds = RowBounds.of(points)
    report_rows = []
    for model_batch in batched(models.toLocalIterator(), ABLATED_MODELS_PER_PASS):
        aucs = _compute_ablation_aucs(points, bounds, model_batch).reshape(
            len(model_batch), -1
        )
        for model, (base_auc, *ablated_aucs) in zip(model_batch, aucs.tolist()):
            report_rows += [
                (model.model, name, base_auc, auc)
                for name, auc in zip(features, ablated_aucs)
            ]
    schema = "model string, feature string, base_roc double, ablated_roc double"
    return create_local_dataframe(points.sparkSession, report_rows, schema)


def _compute_ablation_aucs(
    points: DataFrame, bounds: RowBounds, models: Sequence[Row]
) -> np.ndarray:
    """Return each model's baseline AUC followed by its AUC with each feature removed."""
    variants = []
    for model in models:
        params = np.append(unscale_weights(model.coefs, model.scales), model.intercept)
        variants.append(params * (1 - np.eye(len(params), k=-1)))
    # Ablating a zero weight leaves the model unchanged, so deduplicate variants before scoring.
    unique_variants, inverse_idx = np.unique(
        np.vstack(variants), axis=0, return_inverse=True
    )
    weights = unique_variants[:, :-1].copy()
    intercepts = unique_variants[:, -1]
    points = limit_partition_size(points, len(models), bounds)
    scored = candidate_scores(
        points.withColumn("part", lit(0)),
        "part",
        lambda _, x: round_to_decimals(
            compute_score_matrix(x, weights, intercepts), SCORE_DECIMALS
        ),
    )
    upper_bounds = bounds.total, bounds.total * len(unique_variants)
    aucs_by_group = candidate_roc_areas(scored, "part", at_most=upper_bounds)
    aucs = aucs_by_group.get(0, CandidateAreas.without_rows(len(unique_variants)))
    return np.array(aucs.roc_areas)[inverse_idx]
