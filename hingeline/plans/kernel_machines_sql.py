"""DuckDB reference SQL for the queries on saved kernel machines."""

from hingeline.plans.inputs import FEATURES
from hingeline.plans.inputs_sql import every_row, finite_rows_sql, valid_rows_sql

_CONFIGURED_KERNEL = """CASE kernel
    WHEN 'linear' THEN list_dot_product(x, coords)
    WHEN 'polynomial' THEN (poly_offset + list_dot_product(x, coords)) ** poly_degree
    ELSE exp(-(list_distance(x, coords) ** 2) / (2 * sigma ** 2))
END"""
_L1_DISTANCE = " + ".join(
    f"abs(x[{i}] - coords[{i}])" for i in range(1, len(FEATURES) + 1)
)
_LAPLACIAN_KERNEL = f"exp(-({_L1_DISTANCE}) / sigma)"


def machine_scores_sql(
    points: str,
    key_cols: str,
    kernel: str = _CONFIGURED_KERNEL,
    prototypes: str = "prototypes",
) -> str:
    """Build a subquery that returns ``(key_cols, machine, score)`` for every point and machine.

    ``key_cols`` must uniquely identify a point.
    """
    return f"""(
        SELECT {key_cols}, machine,
            CASE WHEN bool_and(x IS NOT NULL) THEN coalesce(sum(weight * {kernel}), 0) END AS score
        FROM (SELECT {key_cols}, x FROM {points}),
            (FROM kernel_machines LEFT JOIN {prototypes} USING (machine))
        GROUP BY {key_cols}, machine
    )"""


_TRAINING_SCORES = machine_scores_sql(valid_rows_sql("crime_train"), "row_id, y")

MACHINE_SCORES = f"""
SELECT *, (score > 0)::int AS prediction FROM {machine_scores_sql(every_row("crime_test"), "row_id")}
"""

LAPLACIAN_SCORES = f"""
SELECT * FROM {machine_scores_sql(finite_rows_sql("crime_test"), "row_id", _LAPLACIAN_KERNEL)}
WHERE machine IN (SELECT machine FROM kernel_machines WHERE kernel = 'RBF')
"""

MARGIN_VIOLATIONS = f"""
SELECT row_id, machine, y, score, y * score AS margin FROM {_TRAINING_SCORES} WHERE margin < 1
"""

NESTED_SET_ERRORS = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (ORDER BY row_id) AS row_no FROM {valid_rows_sql("crime_test")}
)
SELECT machine, cut, count(*) AS n, avg(score - y) AS mean_residual, sum(score - y) AS sum_residual,
    avg((score - y) ** 2) AS mse, avg((y * score <= 0)::int) AS zero_one_loss
FROM {machine_scores_sql("ranked", "row_no, y")}, unnest([10000, 50000, 100000, 200000]) cuts(cut)
WHERE row_no <= cut GROUP BY ALL
"""

SOFT_MARGIN_OBJECTIVES = f"""
WITH losses AS (
    SELECT machine, count(*) AS n, count(*) FILTER (y * score < 1) AS n_violations,
        avg(greatest(0, 1 - y * score)) AS hinge_loss
    FROM {_TRAINING_SCORES} GROUP BY ALL
), norms AS (
    SELECT machine, sum(other_weight * weight * {_CONFIGURED_KERNEL}) AS sq_norm
    FROM kernel_machines JOIN prototypes USING (machine)
    JOIN (SELECT machine, coords AS x, weight AS other_weight FROM prototypes) USING (machine)
    GROUP BY ALL
)
SELECT losses.*, coalesce(sq_norm, 0) AS sq_norm,
    hinge_loss + 0.2 * coalesce(sq_norm, 0) / 2 AS objective
FROM losses LEFT JOIN norms USING (machine)
"""

SINGLE_PRECISION_DIFFERENCES = f"""
WITH points AS {finite_rows_sql("crime_test")},
narrow_points AS (SELECT row_id, x::float[]::double[] AS x FROM points),
narrow_prototypes AS (
    SELECT machine, coords::float[]::double[] AS coords, weight::float::double AS weight
    FROM prototypes
)
SELECT machine, count(*) AS n,
    avg(abs(narrow.score - exact.score) / greatest(abs(exact.score), 1)) AS mean_shift,
    max(abs(narrow.score - exact.score) / greatest(abs(exact.score), 1)) AS max_shift,
    count(*) FILTER ((narrow.score > 0) != (exact.score > 0)) AS n_flipped
FROM {machine_scores_sql("points", "row_id")} exact
JOIN {machine_scores_sql("narrow_points", "row_id", prototypes="narrow_prototypes")} narrow
    USING (row_id, machine)
GROUP BY ALL
"""
