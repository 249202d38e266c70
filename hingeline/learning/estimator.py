"""The kernel SVM as a ``pyspark.ml`` stage, for use in pipelines and cross-validators."""

from __future__ import annotations

import math

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasLabelCol,
    HasPredictionCol,
    HasRawPredictionCol,
    HasRegParam,
    HasSeed,
)
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, forall, raise_error, size, struct, when

from hingeline.functions.kernels import AnyKernel, CustomKernel, Kernel
from hingeline.functions.losses import is_known_label, predicted_class, signed_label
from hingeline.learning.kernel_svm import SvmRun, train_kernel_svms
from hingeline.operators.features import ID
from hingeline.operators.sampling import DrawSchedule
from hingeline.scoring.kernel_machines import KernelMachines

MACHINE = "svm"


class _KernelSVMParams(
    HasFeaturesCol,
    HasLabelCol,
    HasPredictionCol,
    HasRawPredictionCol,
    HasRegParam,
    HasSeed,
):
    kernel = Param(
        Params._dummy(), "kernel", "linear, polynomial, RBF or a CustomKernel"
    )
    sigma = Param(
        Params._dummy(), "sigma", "width of the RBF kernel", TypeConverters.toFloat
    )
    degree = Param(
        Params._dummy(), "degree", "degree of the polynomial", TypeConverters.toInt
    )
    offset = Param(
        Params._dummy(), "offset", "offset of the polynomial", TypeConverters.toFloat
    )
    steps = Param(
        Params._dummy(), "steps", "number of training steps", TypeConverters.toInt
    )
    batchSize = Param(
        Params._dummy(), "batchSize", "rows drawn per step", TypeConverters.toInt
    )
    idCol = Param(
        Params._dummy(), "idCol", "unique integer row id", TypeConverters.toString
    )

    def __init__(self) -> None:
        super().__init__()
        run, schedule = SvmRun(), DrawSchedule()
        self._setDefault(
            kernel=run.kernel.name,
            sigma=run.kernel.sigma,
            degree=run.kernel.degree,
            offset=run.kernel.offset,
            regParam=run.reg,
            steps=schedule.steps,
            batchSize=schedule.batch_size,
            seed=schedule.seed,
            idCol=ID,
        )

    def _chosen_kernel(self) -> AnyKernel:
        kernel = self.getOrDefault(self.kernel)
        if isinstance(kernel, CustomKernel):
            return kernel
        return Kernel(
            kernel, *map(self.getOrDefault, (self.sigma, self.degree, self.offset))
        )

    def _feature_array(self, dataset: DataFrame) -> Column:
        col_name = self.getFeaturesCol()
        is_vector = isinstance(dataset.schema[col_name].dataType, VectorUDT)
        x = (
            vector_to_array(col_name)
            if is_vector
            else col(col_name).cast("array<double>")
        )
        is_finite = forall(x, lambda value: F.abs(value) < math.inf)
        return (
            when(is_finite, x)
            .otherwise(raise_error(f"{col_name} must be finite"))
            .alias("x")
        )


class KernelSVM(
    Estimator, _KernelSVMParams, DefaultParamsReadable, DefaultParamsWritable
):
    """Kernel SVM estimator for vector or array features and labels encoded as 0/1 or -1/+1.

    See :mod:`hingeline.learning.kernel_svm` for the algorithm.
    """

    def __init__(self, **params: object) -> None:
        super().__init__()
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> KernelSVMModel:
        run = SvmRun(self._chosen_kernel(), self.getRegParam())
        schedule = DrawSchedule(
            *map(self.getOrDefault, (self.steps, self.batchSize, self.seed))
        )
        label = col(self.getLabelCol())
        y = when(is_known_label(label), signed_label(label)).otherwise(
            raise_error("labels must be 1, 0 or -1")
        )
        row_id = col(self.getOrDefault(self.idCol)).cast("long")
        points_df = dataset.select(
            row_id.alias(ID), self._feature_array(dataset), y.alias("y")
        )
        # The filter forces Spark to validate every row, not just the sampled ones.
        validated_df = points_df.where(size("x") + F.abs("y") > 0)
        machines = train_kernel_svms(validated_df, {MACHINE: run}, schedule)
        return self._copyValues(KernelSVMModel(machines.prototypes))


class KernelSVMModel(
    Model, _KernelSVMParams, DefaultParamsReadable, DefaultParamsWritable
):
    """Adds ``rawPrediction = [-score, score]`` and ``prediction``, as MLlib's linear SVM does."""

    def __init__(self, prototypes: DataFrame | None = None) -> None:
        super().__init__()
        self._prototypes = prototypes

    @property
    def machines(self) -> KernelMachines:
        """The fitted model as a DataFrame-backed :class:`KernelMachines`."""
        if self._prototypes is None:
            raise RuntimeError(
                "this model has not been fitted; get one from KernelSVM.fit"
            )
        return KernelMachines.of({MACHINE: self._chosen_kernel()}, self._prototypes)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        points_df = dataset.select(
            struct("*").alias("input"), self._feature_array(dataset)
        )
        score = col("score")
        return self.machines.score(points_df).select(
            "input.*",
            array_to_vector(array(-score, score)).alias(self.getRawPredictionCol()),
            predicted_class(score).cast("double").alias(self.getPredictionCol()),
        )

    def write(self) -> _ModelWriter:
        if isinstance(self._chosen_kernel(), CustomKernel):
            raise ValueError(
                "a custom kernel cannot be saved; save the model's machines instead"
            )
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> _ModelReader:
        return _ModelReader(cls)


class _ModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        self.instance.machines.prototypes.write.parquet(f"{path}/data")
        super().saveImpl(path)


class _ModelReader(DefaultParamsReader):
    def load(self, path: str) -> KernelSVMModel:
        model = super().load(path)
        model._prototypes = self.sparkSession.read.parquet(f"{path}/data")
        return model
