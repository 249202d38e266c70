"""DuckDB reference SQL for the data preparation queries."""

from hingeline.plans.inputs import FEATURES
from hingeline.plans.inputs_sql import (
    FEATURE_NAMES,
    VECTOR,
    finite_rows_sql,
    is_integer_sql,
    is_number_sql,
    text_hash_sql,
    valid_rows_sql,
)

_TRAINING = valid_rows_sql("crime_train")
_FOLD = f"""({text_hash_sql("'fold:42:' || row_id")} % 5)::int"""
_LINES = """(
    SELECT lines.*, headers.line_text AS header, string_split(lines.line_text, ',') AS fields
    FROM csv_lines lines JOIN csv_lines headers USING (file_id) WHERE headers.line_no = 1
)"""

TRAIN_TEST_UNION = """
SELECT 'train' AS dataset, * FROM crime_train UNION ALL SELECT 'test', * FROM crime_test
"""

COLUMN_REPORT = f"""
WITH cells AS (
    SELECT dataset, unnest({[*FEATURES, "crime"]}) AS column_name,
        unnest(list_append({VECTOR}, crime::double)) AS value
    FROM ({TRAIN_TEST_UNION})
), judged AS (
    SELECT *, CASE WHEN if(column_name = 'crime', value IN (1, 0, -1), isfinite(value))
        THEN value END AS valid
    FROM cells
)
SELECT dataset, column_name, count(*) - count(value) AS n_null,
    count(value) - count(valid) AS n_invalid, count(valid) AS n_valid,
    min(valid) AS min_value, max(valid) AS max_value, avg(valid) AS mean,
    stddev_samp(valid) AS std, count(DISTINCT valid) = 1 AS is_constant
FROM judged GROUP BY ALL
"""

LINE_STATUS_COUNTS = f"""
SELECT file_id,
    CASE WHEN line_text = header THEN 'header'
        WHEN line_text = '' THEN 'blank'
        WHEN len(fields) != 18 THEN 'field_count'
        WHEN NOT {is_integer_sql("fields[1]")} THEN 'bad_id'
        WHEN list_contains(fields[2:17], '') THEN 'missing_feature'
        WHEN NOT list_bool_and([{is_number_sql("f")} FOR f IN fields[2:17]]) THEN 'bad_number'
        WHEN fields[18] NOT IN ('0', '1') THEN 'bad_label'
        ELSE 'ok'
    END AS status,
    dataset, count(*) AS n_lines, min(line_no) AS first_line_no
FROM {_LINES} GROUP BY ALL
"""

COLUMN_TYPES = f"""
WITH cells AS (
    SELECT file_id, unnest(fields) AS field, generate_subscripts(fields, 1) AS column_no
    FROM {_LINES} WHERE line_text != header AND len(fields) = len(string_split(header, ','))
), names AS (
    SELECT file_id, dataset, unnest(fields) AS column_name,
        generate_subscripts(fields, 1) AS column_no
    FROM {_LINES} WHERE line_no = 1
), ranked AS (
    SELECT file_id, column_no::int AS column_no, dataset, column_name,
        count(*) FILTER (field = '') AS n_empty, count(*) FILTER (field != '') AS n_values,
        max(CASE WHEN {is_integer_sql("field")} THEN if(try_cast(field AS int) IS NULL, 2, 1)
            WHEN {is_number_sql("field")} THEN 3 ELSE 4 END) FILTER (field != '') AS widest
    FROM names LEFT JOIN cells USING (file_id, column_no) GROUP BY ALL
)
SELECT * EXCLUDE (widest), ['int', 'bigint', 'double', 'string'][widest] AS file_type,
    ['int', 'bigint', 'double', 'string'][max(widest) OVER (PARTITION BY dataset, column_name)]
        AS dataset_type
FROM ranked
"""

FEATURES_AND_LABEL = f"""
SELECT row_id, {", ".join(f"{name}::double AS {name}" for name in FEATURES)}, crime::double AS label
FROM crime_train
"""

ASSEMBLED_VECTORS = (
    f"SELECT row_id, x AS features FROM {finite_rows_sql('crime_train')}"
)

LABELED_POINTS = f"SELECT row_id, x, y FROM {_TRAINING}"

SCALED_TEST_ROWS = f"""
SELECT row_id, {
    ", ".join(
        f"coalesce(x[{position}] / nullif(stds[{position}], 0), 0) AS {name}"
        for position, name in enumerate(FEATURES, 1)
    )
}
FROM {valid_rows_sql("crime_test")}, (
    SELECT list(std ORDER BY position) AS stds
    FROM (
        SELECT position, stddev_samp(x[position]) AS std
        FROM {_TRAINING}, {FEATURE_NAMES} GROUP BY ALL
    )
)
"""

FOLDS = f"SELECT row_id, {_FOLD} AS fold FROM crime_train"

FOLD_STDDEVS = f"""
SELECT fold::int AS fold, feature,
    count(*) FILTER (own_fold = fold) AS n_validation,
    count(*) FILTER (own_fold != fold) AS n_train,
    coalesce(stddev_samp(x[position]) FILTER (own_fold != fold), 0) AS std
FROM (FROM range(5) folds(fold), {FEATURE_NAMES})
LEFT JOIN (SELECT x, {_FOLD} AS own_fold FROM {_TRAINING}) ON true
GROUP BY ALL
"""

NESTED_TEST_SETS = """
SELECT row_id, row_no,
    list_min([cut FOR cut IN [10000, 50000, 100000, 200000] IF cut >= row_no]) AS smallest_cut,
    station_id, crime
FROM (SELECT *, row_number() OVER (ORDER BY row_id) AS row_no FROM crime_test)
WHERE row_no <= 200000
"""

UNIFORM_DRAWS = f"""
WITH ranked AS (
    SELECT row_number() OVER (ORDER BY row_id) - 1 AS row_rank, row_id, y FROM {_TRAINING}
), draws AS (
    SELECT step::int AS step, slot::int AS slot,
        {text_hash_sql("'draw:42:' || step || ':' || slot")} % (SELECT count(*) FROM ranked) AS row_rank
    FROM range(1, 101) steps(step), range(64) slots(slot)
)
SELECT step, slot, row_rank, row_id, y FROM draws JOIN ranked USING (row_rank)
"""
