"""Scoring for additive models, which sum over components such as trees or kernel prototypes."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DoubleType, StructField, StructType

from hingeline.functions.matrices import split_by, to_matrix
from hingeline.operators.distribution import TileSide, tiles, cross_join_entries
from hingeline.sources.workspace import materialize

MAX_BROADCAST_BYTES = 64 << 20
MODEL_BYTES_PER_TILE = 16 << 20

# Maps a feature matrix to an output matrix with one row per input row.
Predictor = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class ModelTableLayout:
    """Storage layout and scoring configuration for a model table.

    Attributes:
        name_col: Column identifying the model a row belongs to.
        unit_col: Column identifying a component, such as a tree, whose rows must stay together.
        outputs: Predictor output column names. Each output must be additive across components.
        compile: Builds a predictor from any subset of one model's complete components.
        row_bytes: SQL expression for a row's in-memory size in bytes.
        points_per_tile: Input rows per tile. Larger values reduce replication of a distributed
            model but make tasks longer.
        unit_rows: Row count of the largest component, used as the minimum block size because
            smaller blocks would mostly be empty.
    """

    name_col: str
    unit_col: str
    outputs: Sequence[str]
    compile: Callable[[pa.Table], Predictor]
    row_bytes: str
    points_per_tile: int
    unit_rows: int = 1


class AdditiveModels:
    """Reusable scorer for an additive model table of any size.

    Model tables up to ``max_bytes`` are broadcast to every task, so scoring needs no shuffle.
    Larger tables stay distributed: each tile pairs a block of input rows with a block of model
    components, and the partial sums are aggregated per row. The number of model blocks never
    exceeds the number of components, so a row is shuffled at most once per tree, regardless of
    tree size.
    """

    def __init__(
        self,
        models_df: DataFrame,
        layout: ModelTableLayout,
        max_bytes: int = MAX_BROADCAST_BYTES,
    ) -> None:
        n_rows, total_bytes = models_df.selectExpr(
            "count(*)", f"coalesce(sum({layout.row_bytes}), 1)"
        ).first()
        self._parts = models_df
        self._layout = layout
        rows_within_budget = (
            n_rows * min(max_bytes, MODEL_BYTES_PER_TILE) // total_bytes
        )
        self._parts_per_tile = max(layout.unit_rows, rows_within_budget)
        self._predictors: dict[object, Predictor] | None = None
        if total_bytes <= max_bytes:
            models = split_by(models_df.toArrow(), layout.name_col)
            self._predictors = {
                name.as_py(): layout.compile(rows) for name, rows in models
            }

    def score(self, points_df: DataFrame) -> DataFrame:
        """Replace ``x`` with the model name and outputs, returning one row per point and model.

        If the input already has the model name column, each row is scored only by that model.
        A null ``x`` produces null outputs.
        """
        if self._predictors is None:
            return self._score_in_tiles(points_df)
        return self._score_in_place(points_df, self._predictors)

    def _score_in_place(
        self, points_df: DataFrame, predictors: dict[object, Predictor]
    ) -> DataFrame:
        name_col = self._layout.name_col
        output_cols = self._layout.outputs
        has_model_col = name_col in points_df.columns
        schema = self._output_schema(points_df.drop("x"))
        name_type = to_arrow_type(schema[name_col].dataType)

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for name, predictor in predictors.items():
                    if has_model_col:
                        rows = batch.filter(pc.equal(batch[name_col], name))
                    else:
                        names = pa.repeat(pa.scalar(name, name_type), len(batch))
                        rows = batch.append_column(name_col, names)
                    yield _append_predictions(rows, predictor, output_cols)

        return points_df.mapInArrow(score_batches, schema)

    def _score_in_tiles(self, points_df: DataFrame) -> DataFrame:
        layout = self._layout
        join_keys = ["_row", layout.name_col]
        indexed_df = materialize(
            points_df.withColumn("_row", monotonically_increasing_id()), "to-score"
        )
        if layout.name_col not in indexed_df.columns:
            indexed_df = cross_join_entries(
                indexed_df, self._parts.select(layout.name_col).distinct()
            )

        def score_tile(input_block: pa.Table, model_block: pa.Table) -> pa.Table:
            if not len(input_block) or not len(model_block):
                return pa.table({})
            predictor = layout.compile(model_block)
            return _append_predictions(
                input_block.select([*join_keys, "x"]), predictor, layout.outputs
            )

        partial_sums_df = tiles(
            TileSide(
                indexed_df.select(*join_keys, "x"), ["_row"], layout.points_per_tile
            ),
            TileSide(self._parts, [layout.unit_col], self._parts_per_tile),
            layout.name_col,
        ).applyInArrow(score_tile, self._output_schema(indexed_df.select(*join_keys)))
        totals_df = partial_sums_df.groupBy(*join_keys).agg(
            *(F.sum(o).alias(o) for o in layout.outputs)
        )
        passthrough_df = indexed_df.drop("x")
        return passthrough_df.join(totals_df, join_keys).select(
            *passthrough_df.drop("_row").columns, *layout.outputs
        )

    def _output_schema(self, passthrough_df: DataFrame) -> StructType:
        fields = list(passthrough_df.schema)
        if self._layout.name_col not in passthrough_df.columns:
            fields.append(self._parts.schema[self._layout.name_col])
        return StructType(
            fields + [StructField(o, DoubleType()) for o in self._layout.outputs]
        )


def _append_predictions(
    rows: pa.Table | pa.RecordBatch, predictor: Predictor, output_cols: Sequence[str]
) -> pa.Table | pa.RecordBatch:
    null_mask = rows["x"].is_null().to_numpy(zero_copy_only=False)
    predictions = np.zeros((len(output_cols), len(rows)))
    if not null_mask.all():
        predictions[:, ~null_mask] = predictor(to_matrix(rows["x"].drop_null())).T
    rows = rows.drop_columns("x")
    for name, column in zip(output_cols, predictions):
        rows = rows.append_column(name, pa.array(column, mask=null_mask))
    return rows
