"""Shared DuckDB subqueries and expressions for the reference SQL."""

from hingeline.plans.inputs import FEATURES

VECTOR = "[" + ", ".join(f"{name}::double" for name in FEATURES) + "]"
ALL_FINITE = " AND ".join(f"isfinite({name}::double)" for name in FEATURES)
SIGNED_LABEL = "CASE WHEN crime = 1 THEN 1 ELSE -1 END::double"

FEATURE_NAMES = f"""(
    SELECT unnest({list(FEATURES)}) AS feature, unnest(range(1, {len(FEATURES) + 1})) AS position
)"""

LINEAR_SCORE = f"""CASE WHEN x IS NOT NULL THEN intercept + list_sum([
    CASE WHEN scales[i] = 0 THEN 0 ELSE coefs[i] * x[i] / scales[i] END
    FOR i IN range(1, {len(FEATURES) + 1})
]) END"""


def every_row(table: str) -> str:
    """Build a subquery for all rows, adding ``x``, which is null unless all features are finite."""
    return f"""(
        FROM {finite_rows_sql(table)}
        UNION ALL SELECT *, NULL FROM {table} WHERE ({ALL_FINITE}) IS NOT TRUE
    )"""


def finite_rows_sql(table: str) -> str:
    """Build a subquery for rows whose features are all finite, adding the feature vector ``x``."""
    return f"(SELECT *, {VECTOR} AS x FROM {table} WHERE {ALL_FINITE})"


def valid_rows_sql(table: str) -> str:
    """Build a subquery for rows with finite features and a known label, adding ``x`` and ``y``."""
    return f"(SELECT *, {SIGNED_LABEL} AS y FROM {finite_rows_sql(table)} WHERE crime IN (1, 0, -1))"


def text_hash_sql(text: str) -> str:
    """Build an expression that parses the first 15 hex digits of a string's MD5 as an integer."""
    return f"('0x' || substr(md5({text}), 1, 15))::bigint"


def sq_distance(a: str, b: str) -> str:
    """Build an expression for the squared Euclidean distance between two equal-length lists."""
    return f"list_sum([(pair[1] - pair[2]) ** 2 FOR pair IN list_zip({a}, {b})])"


def is_integer_sql(field: str) -> str:
    """Build a predicate that checks whether a CSV field is a 64-bit integer."""
    return f"(regexp_full_match({field}, '[+-]?[0-9]+') AND try_cast({field} AS bigint) NOT NULL)"


def is_number_sql(field: str) -> str:
    """Build a predicate that checks whether a CSV field is a finite number."""
    return rf"""(
        regexp_full_match({field}, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
        AND coalesce(isfinite(try_cast({field} AS double)), false)
    )"""


def curve_sql(scores: str, keys: str) -> str:
    """Build a subquery for the cumulative class counts at each distinct score, per key."""
    return f"""(
        SELECT *,
            row_number() OVER down AS point_no,
            (sum(positives) OVER down)::bigint AS tp,
            (sum(negatives) OVER down)::bigint AS fp,
            (sum(positives) OVER whole)::bigint AS n_positive,
            (sum(negatives) OVER whole)::bigint AS n_negative
        FROM (
            SELECT {keys}, score + 0 AS threshold,
                count(*) FILTER (y > 0) AS positives, count(*) FILTER (y < 0) AS negatives
            FROM {scores} GROUP BY ALL
        )
        WINDOW whole AS (PARTITION BY {keys}), down AS (PARTITION BY {keys} ORDER BY threshold DESC)
    )"""


def auc_sql(scores: str, keys: str) -> str:
    """Build a subquery for class counts and trapezoidal ROC and precision-recall AUC, per key."""
    return f"""(
        SELECT {keys}, n_positive, n_negative,
            CASE WHEN n_positive = 0 THEN 0 WHEN n_negative = 0 THEN 1
                ELSE sum(negatives * (tp + earlier_tp) / 2) / n_positive / n_negative
            END::double AS roc_area,
            CASE WHEN n_positive = 0 THEN 0 WHEN n_negative = 0 THEN 1
                ELSE sum(positives * (ppv + coalesce(earlier_ppv, ppv)) / 2) / n_positive
            END::double AS pr_area
        FROM (
            SELECT *, tp / (tp + fp) AS ppv,
                lag(tp, 1, 0) OVER down AS earlier_tp, lag(tp / (tp + fp)) OVER down AS earlier_ppv
            FROM {curve_sql(scores, keys)}
            WINDOW down AS (PARTITION BY {keys} ORDER BY point_no)
        )
        GROUP BY {keys}, n_positive, n_negative
    )"""
