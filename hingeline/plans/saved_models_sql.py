"""DuckDB reference SQL for the queries on saved linear models and forests."""

from hingeline.plans.inputs_sql import (
    FEATURE_NAMES,
    LINEAR_SCORE,
    auc_sql,
    every_row,
    finite_rows_sql,
    valid_rows_sql,
)

_HOLDOUT = valid_rows_sql("crime_test")

# Recursively list the nodes on each test row's decision paths; `moves` is the node depth.
_TREE_TRAVERSAL_CTES = f"""
RECURSIVE points AS MATERIALIZED (SELECT row_id, x FROM {finite_rows_sql("crime_test")}),
visits AS (
    SELECT row_id, 0 AS moves, forest_nodes.* FROM points, forest_nodes WHERE node_no = 0
    UNION ALL
    SELECT row_id, moves + 1, child.*
    FROM (
        SELECT row_id, moves, model, tree_no,
            if(x[feature_no] <= threshold, left_no, right_no) AS next_no
        FROM visits JOIN points USING (row_id) WHERE feature_no IS NOT NULL
    ) step
    JOIN forest_nodes child
        ON child.model = step.model AND child.tree_no = step.tree_no AND child.node_no = next_no
),
forest_scores AS (
    SELECT row_id, model, sum(if(feature_no IS NULL, positive_share, 0)) AS score,
        score / count(*) FILTER (moves = 0) AS probability
    FROM visits GROUP BY row_id, model
)"""

LATEST_DELIVERIES = f"""(
    SELECT * FROM {every_row("live_rows")}
    QUALIFY row_number() OVER (PARTITION BY obs_id ORDER BY revision DESC, delivery_id DESC) = 1
)"""

LINEAR_SCORES = f"""
SELECT row_id, model, {LINEAR_SCORE} AS score,
    CASE WHEN family = 'logistic' THEN 1 / (1 + exp(-score)) END AS probability,
    (score > 0)::int AS prediction
FROM {every_row("crime_test")}, linear_models
"""

FOREST_SCORES = f"""
WITH {_TREE_TRAVERSAL_CTES}
SELECT row_id, model, score, probability, (probability > 0.5)::int AS prediction
FROM (FROM crime_test, (SELECT DISTINCT model FROM forest_nodes))
LEFT JOIN forest_scores USING (row_id, model)
"""

HOLDOUT_AREAS = f"""
WITH {_TREE_TRAVERSAL_CTES}, scored AS (
    SELECT family, model, y, round({LINEAR_SCORE}, 9) AS score FROM {_HOLDOUT}, linear_models
    UNION ALL
    SELECT 'forest', model, y, round(score, 9) FROM {_HOLDOUT} JOIN forest_scores USING (row_id)
)
SELECT family, model, n_positive + n_negative AS n, roc_area, pr_area
FROM {auc_sql("scored", "family, model")}
"""

TOP_STATIONS = f"""
SELECT model, obs_day,
    (row_number() OVER (PARTITION BY model, obs_day ORDER BY top_score DESC, station_id))::int
        AS place,
    station_id, top_score, n_rows
FROM (
    SELECT model, observed_at::date AS obs_day, station_id,
        round(max({LINEAR_SCORE}), 9) AS top_score, count(*) AS n_rows
    FROM {finite_rows_sql("crime_test")}, linear_models
    WHERE station_id IS NOT NULL AND observed_at IS NOT NULL GROUP BY ALL
)
QUALIFY place <= 10
"""

ABLATED_AREAS = f"""
WITH variants AS (
    SELECT model, feature, intercept, scales,
        [if(i = position, 0, coefs[i]) FOR i IN range(1, len(coefs) + 1)] AS coefs
    FROM linear_models, (FROM {FEATURE_NAMES} UNION ALL SELECT 'none', 0)
), scored AS (
    SELECT model, feature, y, round({LINEAR_SCORE}, 9) AS score FROM {_HOLDOUT}, variants
), measured AS MATERIALIZED {auc_sql("scored", "model, feature")}
SELECT model, ablated.feature, base.roc_area AS base_roc, ablated.roc_area AS ablated_roc
FROM measured base JOIN measured ablated USING (model)
WHERE base.feature = 'none' AND ablated.feature != 'none'
"""

FOREST_SIZE_AREAS = f"""
WITH {_TREE_TRAVERSAL_CTES}, sizes AS (
    FROM unnest([10, 50, 100]) trees(max_trees), unnest([2, 5, 10, 30]) depths(max_depth)
), sums AS (
    SELECT row_id, model, max_trees, max_depth, (count(*) FILTER (moves = 0))::int AS n_trees,
        round(sum(if(moves = max_depth OR feature_no IS NULL, positive_share, 0)), 9) AS score
    FROM visits, sizes WHERE tree_no <= max_trees AND moves <= max_depth GROUP BY ALL
), scored AS (FROM sums JOIN {_HOLDOUT} USING (row_id))
SELECT model, max_trees, max_depth, n_trees, n_positive + n_negative AS n, roc_area
FROM {auc_sql("scored", "model, max_trees, max_depth, n_trees")}
"""

CURRENT_LINEAR_SCORES = f"""
SELECT obs_id, model, revision, delivery_id, station_id, {LINEAR_SCORE} AS score
FROM {LATEST_DELIVERIES}, linear_models
"""
