"""Standard MLlib pipelines that combine assembly, scaling and classification in a saveable model.

They accept flat DataFrames with any number of feature columns and any MLlib classifier, including
:class:`hingeline.learning.estimator.KernelSVM`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

import numpy as np
from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import (
    LinearSVC,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.tuning import CrossValidator
from pyspark.ml.util import HasTrainingSummary
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, lit, struct, when

from hingeline.functions.hashing import DEFAULT_FOLDS, DEFAULT_SEED
from hingeline.functions.losses import hinge_loss, log_loss, signed_label
from hingeline.functions.vectors import quoted
from hingeline.learning.linear import LinearModel, Penalty, fit_linear
from hingeline.operators.curves import compute_auc_from_scores
from hingeline.operators.distribution import limit_partition_size
from hingeline.operators.features import (
    ID,
    LABEL,
    has_finite_features,
    filter_valid_rows,
)
from hingeline.scoring.linear import LINEAR_MODEL_SCHEMA, score_linear
from hingeline.sources.tables import create_local_dataframe
from hingeline.sources.workspace import cached, new_scratch_path

# An SVM fit has stalled if more than STALL_FRACTION of rows are within MARGIN_WIDTH of the margin.
STALL_FRACTION = 0.02
MARGIN_WIDTH = 0.002


def logistic_classifier(reg: float = 0.1, l1_ratio: float = 0.1) -> LogisticRegression:
    """Create a logistic regression with an elastic net penalty of strength ``reg``."""
    return LogisticRegression(
        family="binomial", regParam=reg, elasticNetParam=l1_ratio, tol=1e-8
    )


def svm_classifier(reg: float = 0.01) -> LinearSVC:
    """Create a linear soft-margin SVM with an L2 penalty."""
    return LinearSVC(regParam=reg)


def linear_classifier(family: str, penalty: Penalty) -> LogisticRegression | LinearSVC:
    """Create a ``logistic`` or ``svm`` classifier with the given penalty."""
    if family == "logistic":
        return logistic_classifier(penalty.reg, penalty.mix)
    if family != "svm" or penalty.mix:
        raise ValueError(f"MLlib has no {family!r} model with {penalty}")
    return svm_classifier(penalty.reg).setTol(1e-4)


def forest_classifier(
    num_trees: int = 80, max_depth: int = 2, seed: int = DEFAULT_SEED
) -> RandomForestClassifier:
    """Create a random forest using Gini impurity. Sampling also depends on input partitioning."""
    return RandomForestClassifier(numTrees=num_trees, maxDepth=max_depth, seed=seed)


def assembler(feature_cols: Sequence[str]) -> VectorAssembler:
    """Create an assembler for the ``features`` vector, in column order. It rejects null and NaN."""
    return VectorAssembler(inputCols=list(feature_cols), outputCol="features")


def scaled_pipeline(
    feature_cols: Sequence[str] | None, classifier: Estimator
) -> Pipeline:
    """Build a pipeline that assembles, scales to unit variance without centring, and classifies.

    If ``feature_cols`` is None, the input must already contain the ``features`` vector.
    """
    assembler_stages = [] if feature_cols is None else [assembler(feature_cols)]
    scaler = StandardScaler(inputCol="features", outputCol="scaled", withMean=False)
    classifier_stage = classifier.copy(
        {classifier.featuresCol: "scaled", classifier.labelCol: "label"}
    )
    return _SummaryFreePipeline(stages=[*assembler_stages, scaler, classifier_stage])


def training_examples(
    df: DataFrame, feature_cols: Sequence[str], label_col: str = LABEL, id_col: str = ID
) -> DataFrame:
    """Select the id, the features and a 0/1 ``label`` from the valid rows."""
    label = (col(label_col).cast("double") == 1).cast("double").alias("label")
    return filter_valid_rows(df, feature_cols, label_col).select(
        id_col, *map(quoted, feature_cols), label
    )


def to_mllib_examples(points: DataFrame) -> DataFrame:
    """Replace ``x`` and ``y`` with MLlib's ``features`` vector and 0/1 ``label``."""
    columns = {"features": array_to_vector("x"), "label": (col("y") > 0).cast("double")}
    return points.withColumns(columns).drop("x", "y")


def fit_one_linear(
    points: DataFrame, family: str, penalty: Penalty
) -> tuple[LinearModel, int]:
    """Fit a scaled linear model with MLlib; return it, with its objective, and the row count.

    ``LinearSVC`` assumes the mean hinge loss is smooth. That fails when many rows, such as
    duplicates, lie exactly on the margin, and the fit stalls about 1% above the minimum.
    A stalled fit is detected by counting those rows, and is refitted with a smoothed loss.
    """
    # Every row is cached twice: once here, and again by MLlib after scaling.
    with cached(limit_partition_size(points.select("x", "y"), weight=2)) as train_df:
        n_rows, n_positive = train_df.selectExpr("count(*)", "count_if(y > 0)").first()
        if not 0 < n_positive < n_rows:
            raise ValueError(
                f"training needs both classes, got {n_positive} positives in {n_rows} rows"
            )
        stages = scaled_pipeline(None, linear_classifier(family, penalty)).getStages()
        model = extract_linear_model(
            family, Pipeline(stages=stages).fit(to_mllib_examples(train_df))
        )

        n_features = len(model.coefs)
        margin = col("y") * col("score")
        model_df = create_local_dataframe(
            train_df.sparkSession, [model.as_row(family)], LINEAR_MODEL_SCHEMA
        )
        loss = (log_loss if family == "logistic" else hinge_loss)(margin)
        agg_exprs = avg(loss), count_if(F.abs(margin - 1) < MARGIN_WIDTH)
        mean_loss, n_on_margin = (
            score_linear(train_df, model_df, n_features).agg(*agg_exprs).first()
        )
        if family == "svm" and n_on_margin > STALL_FRACTION * n_rows:
            return fit_linear(train_df, n_features, family, [penalty]).models[0], n_rows
    reg_term = penalty.regularizer(n_features).value(np.append(model.coefs, 0.0))
    return replace(model, objective=mean_loss + float(reg_term)), n_rows


def extract_linear_model(family: str, pipeline_model: PipelineModel) -> LinearModel:
    """Extract the scales and coefficients of a fitted pipeline that ends in a linear classifier."""
    *_, scaler, classifier = pipeline_model.stages
    coefs = classifier.coefficients.toArray().tolist()
    return LinearModel(family, scaler.std.tolist(), coefs, classifier.intercept)


def predict(
    model: PipelineModel, df: DataFrame, keep: Sequence[str] = (ID,)
) -> DataFrame:
    """Return ``(*keep, score, probability, prediction)`` for every row of ``df`` in one scan.

    All three outputs are null for rows with a null, NaN or infinite feature. ``probability`` is
    also null if the classifier does not produce probabilities.
    """
    feature_cols = model.stages[0].getInputCols()
    is_valid = col("_usable")
    # The assembler rejects invalid rows, so zero-fill their features and null out their outputs.
    imputed_exprs = [
        f"if(_usable, double({name}), 0D) AS {name}"
        for name in map(quoted, feature_cols)
    ]
    input_df = df.withColumns(
        {"_kept": struct(*keep), "_usable": has_finite_features(df, feature_cols)}
    )
    scored_df = model.transform(input_df.selectExpr("_kept", "_usable", *imputed_exprs))
    probability = lit(None).cast("double")
    if "probability" in scored_df.columns:
        probability = vector_to_array("probability")[1]
    return scored_df.select(
        "_kept.*",
        when(is_valid, vector_to_array("rawPrediction")[1]).alias("score"),
        when(is_valid, probability).alias("probability"),
        when(is_valid, col("prediction").cast("int")).alias("prediction"),
    )


def evaluate_holdout_auc(
    model: PipelineModel, df: DataFrame, label_col: str = LABEL
) -> DataFrame:
    """Return the model's exact ROC AUC and PR AUC on the valid rows as ``(metric, value)``."""
    valid_df = filter_valid_rows(df, model.stages[0].getInputCols(), label_col)
    scored_df = predict(model, valid_df, keep=[label_col]).withColumns(
        {"model": lit(model.uid), "y": signed_label(col(label_col))}
    )
    return compute_auc_from_scores(scored_df, ["model"]).unpivot(
        [], ["roc_area", "pr_area"], "metric", "value"
    )


def cross_validate(
    examples: DataFrame,
    pipeline: Pipeline,
    param_grid: Sequence[Mapping[str, object]],
    n_folds: int = DEFAULT_FOLDS,
    parallelism: int = 8,
) -> tuple[list[float], PipelineModel]:
    """Return the mean exact ROC AUC of each grid entry, and the refitted best model.

    Folds come from the ``fold`` column. Each entry maps classifier parameter names to values, and
    ties go to the first entry. Every (fold, entry) pair is a separate fit; up to ``parallelism``
    fits run concurrently.
    """
    classifier = pipeline.getStages()[-1]
    cv_model = CrossValidator(
        estimator=pipeline,
        estimatorParamMaps=[
            {classifier.getParam(name): value for name, value in params.items()}
            for params in param_grid
        ],
        evaluator=BinaryClassificationEvaluator(numBins=0),
        numFolds=n_folds,
        foldCol="fold",
        parallelism=parallelism,
    ).fit(examples)
    return [float(auc) for auc in cv_model.avgMetrics], cv_model.bestModel


class _SummaryFreePipeline(Pipeline):
    """A pipeline that drops the training summary by saving and reloading the classifier.

    The summary references the Spark session, which is then serialised with every scoring task.
    In Spark 4.1 that fails once anything in the session has used an ``Observation``.
    """

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        model = super()._fit(dataset)
        classifier = model.stages[-1]
        if isinstance(classifier, HasTrainingSummary):
            path = new_scratch_path(dataset.sparkSession, "classifier")
            classifier.save(path)
            model.stages[-1] = type(classifier).load(path)
        return model
