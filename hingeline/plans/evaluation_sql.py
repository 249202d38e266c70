"""DuckDB reference SQL for the evaluation queries."""

from hingeline.plans.inputs import FEATURES
from hingeline.plans.inputs_sql import (
    SIGNED_LABEL,
    VECTOR,
    auc_sql,
    curve_sql,
    valid_rows_sql,
)

_FINITE_SCORES = "(SELECT DISTINCT * FROM score_log WHERE isfinite(score))"
LABELED_SCORES = (
    f"(SELECT *, {SIGNED_LABEL} AS y FROM {_FINITE_SCORES} WHERE crime IN (1, 0, -1))"
)

ROC_AREAS = f"SELECT * EXCLUDE (pr_area) FROM {auc_sql(LABELED_SCORES, 'scorer')}"

PR_AREAS = f"SELECT * EXCLUDE (roc_area) FROM {auc_sql(LABELED_SCORES, 'scorer')}"

STATION_AREAS = f"""
SELECT * FROM {auc_sql(LABELED_SCORES, "scorer, station_id")} WHERE station_id IS NOT NULL
"""

CURVE_POINTS = f"""
SELECT scorer, point_no, threshold, tp, fp,
    tp / nullif(n_positive, 0) AS tpr, fp / nullif(n_negative, 0) AS fpr, tp / (tp + fp) AS ppv
FROM {curve_sql(LABELED_SCORES, "scorer")}
"""

BEST_THRESHOLDS = f"""
SELECT scorer, threshold, tp, fp, n_positive - tp AS fn, 2 * tp / (2 * tp + fp + fn) AS f1
FROM {curve_sql(LABELED_SCORES, "scorer")}
QUALIFY row_number() OVER (PARTITION BY scorer ORDER BY f1 DESC, threshold DESC) = 1
"""

RESIDUALS = f"""
SELECT scorer, count(*) AS n, avg(score - y) AS mean_residual, sum(score - y) AS sum_residual,
    avg((score - y) ** 2) AS mse
FROM {LABELED_SCORES} GROUP BY ALL
"""

CONFUSION_COUNTS = f"""
SELECT scorer, count(*) AS n, avg((y * score <= 0)::int) AS zero_one_loss,
    count(*) FILTER (score = 0) AS n_zero,
    count(*) FILTER (score > 0 AND y > 0) AS tp, count(*) FILTER (score > 0 AND y < 0) AS fp,
    count(*) FILTER (score <= 0 AND y < 0) AS tn, count(*) FILTER (score <= 0 AND y > 0) AS fn
FROM {LABELED_SCORES} GROUP BY ALL
"""

CALIBRATION_BINS = f"""
SELECT scorer, least(floor(10 * p), 9)::int AS bin_no, count(*) AS n, avg(p) AS mean_probability,
    avg((y > 0)::int) AS positive_rate,
    avg(CASE WHEN y * score < -40 THEN -y * score ELSE ln(1 + exp(-y * score)) END) AS log_loss
FROM (SELECT *, 1 / (1 + exp(-score)) AS p FROM {LABELED_SCORES}) GROUP BY ALL
"""

SCORER_AGREEMENT = f"""
WITH scores AS (SELECT *, count(*) OVER (PARTITION BY scorer) AS n FROM {_FINITE_SCORES})
SELECT a.scorer AS scorer_a, b.scorer AS scorer_b, count(*) AS n_shared,
    max(a.n) - count(*) AS n_only_a, max(b.n) - count(*) AS n_only_b,
    avg(abs(a.score - b.score)) AS mean_abs_diff, max(abs(a.score - b.score)) AS max_abs_diff,
    count(*) FILTER ((a.score > 0) != (b.score > 0)) AS n_flipped
FROM scores a JOIN scores b ON a.case_id = b.case_id AND a.scorer < b.scorer
GROUP BY ALL
"""


def _placement_value_sql(score_col: str) -> str:
    """Build the SQL expression for a case's DeLong placement value.

    This is the fraction of opposite-class cases it is correctly ranked against. Ties count as half.
    """
    pair_partition = "PARTITION BY scorer_a, scorer_b"
    template = (
        f"(count(*) FILTER ({{0}}) OVER ({pair_partition} ORDER BY {score_col} {{1}})"
        f" - count(*) FILTER ({{0}}) OVER ({pair_partition}, {score_col}) / 2)"
        f" / nullif(count(*) FILTER ({{0}}) OVER ({pair_partition}), 0)"
    )
    return f"if(y > 0, {template.format('y < 0', 'ASC')}, {template.format('y > 0', 'DESC')})"


PAIRED_ROC_TESTS = f"""
WITH shared AS (
    SELECT a.scorer AS scorer_a, b.scorer AS scorer_b, y, a.score + 0 AS u, b.score + 0 AS v
    FROM {LABELED_SCORES} a JOIN {LABELED_SCORES} b USING (case_id, y) WHERE a.scorer < b.scorer
), placed AS (
    SELECT *, {_placement_value_sql("u")} AS a, {_placement_value_sql("v")} AS b FROM shared
)
SELECT scorer_a, scorer_b,
    count(*) FILTER (y > 0) AS n_positive, count(*) FILTER (y < 0) AS n_negative,
    coalesce(avg(a) FILTER (y > 0), sign(n_positive)) AS roc_a,
    coalesce(avg(b) FILTER (y > 0), sign(n_positive)) AS roc_b,
    sqrt(var_samp(a - b) FILTER (y > 0) / n_positive + var_samp(a - b) FILTER (y < 0) / n_negative)
        AS std_error,
    if(std_error > 1e-12, (roc_a - roc_b) / std_error, NULL) AS z_score
FROM placed GROUP BY scorer_a, scorer_b
"""

FEATURE_DRIFT = f"""
WITH latest AS (
    FROM live_rows
    QUALIFY row_number() OVER (PARTITION BY obs_id ORDER BY revision DESC, delivery_id DESC) = 1
), live AS (
    SELECT date_trunc('month', observed_at)::date AS obs_month, {VECTOR} AS x
    FROM latest WHERE observed_at IS NOT NULL
), points AS (
    SELECT obs_month, x, true AS is_live FROM live
    UNION ALL
    SELECT obs_month, x, false
    FROM {valid_rows_sql("crime_train")}, (SELECT DISTINCT obs_month FROM live)
), entries AS (
    SELECT obs_month, is_live, unnest({list(FEATURES)}) AS feature,
        unnest([if(isfinite(v), v + 0, NULL) FOR v IN x]) AS value
    FROM points
), gaps AS (
    SELECT *,
        count(value) FILTER (is_live) OVER up / nullif(count(value) FILTER (is_live) OVER whole, 0)
        - count(value) FILTER (NOT is_live) OVER up
            / nullif(count(value) FILTER (NOT is_live) OVER whole, 0) AS gap
    FROM entries
    WINDOW whole AS (PARTITION BY obs_month, feature),
        up AS (PARTITION BY obs_month, feature ORDER BY value)
)
SELECT obs_month, feature, count(*) FILTER (NOT is_live) AS n_train,
    count(value) FILTER (is_live) AS n_live, count(*) - count(value) AS n_missing,
    max(abs(gap)) AS ks_distance
FROM gaps GROUP BY ALL
"""
