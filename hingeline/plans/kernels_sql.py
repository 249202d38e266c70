"""DuckDB reference SQL for the kernel matrix queries."""

from hingeline.plans.inputs_sql import finite_rows_sql, sq_distance

_OPERANDS = """(
    SELECT * REPLACE (coords::double[] AS coords) FROM kernel_operands
    WHERE list_bool_and([coalesce(isfinite(c), false) FOR c IN coords])
)"""
_PAIRS = f"""(
    SELECT a.point_id AS left_id, b.point_id AS right_id, batch_id,
        a.side = 'w' AND b.side = 'x' AS left_to_right,
        if(len(a.coords) = len(b.coords), list_dot_product(a.coords, b.coords), NULL) AS dot,
        if(len(a.coords) = len(b.coords), {sq_distance("a.coords", "b.coords")}, NULL) AS d2
    FROM {_OPERANDS} a JOIN {_OPERANDS} b USING (batch_id)
)"""

BATCH_DOT_PRODUCTS = f"""
SELECT left_id, right_id, batch_id, dot AS value FROM {_PAIRS} WHERE left_to_right
"""

BATCH_SQ_DISTANCES = f"""
SELECT left_id, right_id, batch_id, d2 AS value FROM {_PAIRS} WHERE left_to_right
"""

GRAM_MATRICES = f"""
SELECT left_id, right_id, batch_id,
    dot AS linear_value, (1 + dot) ** 2 AS polynomial_value, exp(-d2 / 2) AS rbf_value
FROM {_PAIRS}
"""

LANDMARK_POLYNOMIALS = f"""
SELECT row_id, landmark_id, (1 + list_dot_product(x, coords)) ** 2 AS value
FROM {finite_rows_sql("crime_test")}, landmarks
"""

LANDMARK_SIMILARITIES = f"""
SELECT row_id, landmark_id, exp(-{sq_distance("x", "coords")} / 2) AS value
FROM {finite_rows_sql("crime_test")}, landmarks
"""
