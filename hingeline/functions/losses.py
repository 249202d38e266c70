"""Column expressions for labels, link functions and losses. A *margin* is ``y * score``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, expr, greatest, lit, log1p, when

from hingeline.functions.vectors import quoted

# Label codes: 1 is the positive class; both 0 and -1 are the negative class.
LABEL_CODES = (1, 0, -1)

# Computed scores are compared at this precision so that summation order cannot break a tie.
SCORE_DECIMALS = 9


def is_known_label(label: Column) -> Column:
    """Check whether the label is one of ``LABEL_CODES``."""
    return label.cast("double").isin(*LABEL_CODES)


def signed_label(label: Column) -> Column:
    """Map a valid label code to +1.0 or -1.0."""
    return when(label.cast("double") == 1, 1.0).otherwise(-1.0)


def predicted_class(score: Column, threshold: float = 0.0) -> Column:
    """Return 1 if the score is strictly above the threshold, else 0; null for a null score."""
    return (score > threshold).cast("int")


def round_score(score_col: str) -> Column:
    """Round a score to ``SCORE_DECIMALS`` places, much faster than Spark's decimal rounding."""
    score = quoted(score_col)
    scale = f"1e{SCORE_DECIMALS}"
    return expr(f"if(abs({score}) < 1e15, rint({score} * {scale}) / {scale}, {score})")


def sigmoid(score: Column) -> Column:
    """Convert a raw score to a probability with the logistic function."""
    return 1 / (1 + exp(-score))


def log_loss(margin: Column) -> Column:
    """Compute ``ln(1 + exp(-margin))`` in a numerically stable form that avoids overflow."""
    return greatest(-margin, lit(0.0)) + log1p(exp(-F.abs(margin)))


def hinge_loss(margin: Column) -> Column:
    """Compute ``max(0, 1 - margin)``; null for a null margin."""
    return when(margin >= 1, 0.0).otherwise(1 - margin)


def zero_one_error(margin: Column) -> Column:
    """Return 1.0 for a misclassified row. A score of exactly zero is an error for both classes."""
    return (margin <= 0).cast("double")
