"""The command line: train a model, score or ingest files, or run a ready-made query."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from hingeline.functions.kernels import KERNEL_NAMES, Kernel
from hingeline.jobs.inputs import INPUT_FORMATS, InputOptions
from hingeline.jobs.kernel_svm import (
    PARQUET_INPUT,
    TEST_ROWS,
    train_and_test_kernel_svm,
)
from hingeline.jobs.scoring import SCORING_FORMATS, score_files
from hingeline.jobs.tuned_classifiers import (
    tune_linear_svm,
    tune_logistic_regression,
    tune_random_forest,
)
from hingeline.learning.kernel_svm import SvmRun
from hingeline.learning.tuning import SOLVERS
from hingeline.operators.sampling import DrawSchedule
from hingeline.plans import (
    evaluation,
    kernel_machines,
    kernel_training,
    kernels,
    mllib,
    preparation,
    saved_models,
    training,
)
from hingeline.session import build_session
from hingeline.sources.csv import ingest_csv
from hingeline.sources.tables import create_local_dataframe

TUNING_JOBS = {
    "logistic-regression": tune_logistic_regression,
    "linear-svm": tune_linear_svm,
    "random-forest": tune_random_forest,
}
QUERY_MODULES = (
    preparation,
    training,
    mllib,
    kernels,
    kernel_training,
    kernel_machines,
    saved_models,
    evaluation,
)
MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested subcommand and show or write its result."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("hingeline").setLevel(logging.INFO)
    result_df = args.run(build_session(f"hingeline {args.command}"), args)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(MAX_DISPLAY_ROWS, truncate=False)


def discover_queries(
    modules: Sequence[ModuleType] = QUERY_MODULES,
) -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="hingeline", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, summary: str, handler: Callable
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(name, help=summary, description=summary)
        command.add_argument(
            "--output", help="write the result here as Parquet; default: show it"
        )
        command.set_defaults(run=handler)
        return command

    for name in TUNING_JOBS:
        command = add_command(
            name, f"tune, save and test a {name.replace('-', ' ')}", _tune
        )
        _add_input_args(command, InputOptions())
        command.add_argument("model", help="new folder for the refitted model")
        if TUNING_JOBS[name] is not tune_random_forest:
            command.add_argument(
                "--solver",
                choices=SOLVERS,
                default=SOLVERS[0],
                help="mllib suits many features",
            )

    command = add_command(
        "kernel-svm", "train and test a kernel SVM", _train_kernel_svm
    )
    _add_input_args(command, PARQUET_INPUT)
    _add_kernel_svm_args(command)

    command = add_command("score", "score new files with a saved model", _score)
    command.add_argument("model", help="folder that a training job saved")
    command.add_argument("input", help="file or folder to score")
    command.add_argument("scores", help="new folder for the scored table")
    command.add_argument(
        "--format", choices=SCORING_FORMATS, default=SCORING_FORMATS[0]
    )
    command.add_argument(
        "--id-col", default=InputOptions().id_col, help="default: %(default)s"
    )
    command.add_argument("--rejects", help="new folder for the unusable lines")

    command = add_command(
        "ingest", "turn CSV files into typed tables and a quarantine", _ingest
    )
    command.add_argument("train", help="training file or folder")
    command.add_argument("test", help="test file or folder")
    command.add_argument("tables", help="folder for the tables")
    command.add_argument("--load", default="initial", help="name of this set of files")
    command.add_argument(
        "--format", choices=INPUT_FORMATS[:2], default=INPUT_FORMATS[0]
    )
    command.add_argument(
        "--features", nargs="+", help="with --format csv, the columns to take"
    )

    command = add_command("query", "run a ready-made query over a data folder", _query)
    queries = discover_queries()
    command.formatter_class = argparse.RawDescriptionHelpFormatter
    command.epilog = "\n".join(
        f"{name}\n    {query.__doc__.splitlines()[0]}"
        for name, query in queries.items()
    )
    command.add_argument(
        "name", choices=queries, metavar="name", help="one of the queries below"
    )
    command.add_argument("data_dir", help="folder of Parquet tables")
    return parser


def _add_input_args(command: argparse.ArgumentParser, defaults: InputOptions) -> None:
    command.add_argument("train", help="training file or folder")
    command.add_argument("test", help="test file or folder")
    command.add_argument(
        "--format",
        choices=INPUT_FORMATS,
        default=defaults.format,
        help="default: %(default)s",
    )
    command.add_argument(
        "--label-col", default=defaults.label_col, help="default: %(default)s"
    )
    command.add_argument(
        "--id-col", default=defaults.id_col, help="generated if it is absent"
    )
    command.add_argument("--rejects", help="new folder for the unusable rows")
    command.add_argument("--features", nargs="+", help="default: all other columns")


def _add_kernel_svm_args(command: argparse.ArgumentParser) -> None:
    run, schedule = SvmRun(), DrawSchedule()
    command.add_argument("--model", help="new folder for the fitted machine")
    command.add_argument("--kernel", choices=KERNEL_NAMES, default=run.kernel.name)
    command.add_argument(
        "--sigma", type=float, default=run.kernel.sigma, help="RBF width"
    )
    command.add_argument("--degree", type=int, default=run.kernel.degree)
    command.add_argument("--offset", type=float, default=run.kernel.offset)
    command.add_argument("--reg", type=float, default=run.reg, help="penalty strength")
    command.add_argument("--steps", type=int, default=schedule.steps)
    command.add_argument("--batch-size", type=int, default=schedule.batch_size)
    command.add_argument("--seed", type=int, default=schedule.seed)
    command.add_argument(
        "--test-rows", type=int, default=TEST_ROWS, help="0 scores all rows"
    )


def _input_options(args: argparse.Namespace) -> InputOptions:
    return InputOptions(
        args.format, args.label_col, args.id_col, args.rejects, args.features
    )


def _tune(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job = TUNING_JOBS[args.command]
    kwargs = {"solver": args.solver} if "solver" in args else {}
    return job(
        spark, args.train, args.test, args.model, options=_input_options(args), **kwargs
    )


def _score(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    paths = args.model, args.input, args.scores
    return score_files(spark, *paths, args.format, args.id_col, args.rejects)


def _train_kernel_svm(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return train_and_test_kernel_svm(
        spark,
        args.train,
        args.test,
        args.model,
        SvmRun(Kernel(args.kernel, args.sigma, args.degree, args.offset), args.reg),
        DrawSchedule(args.steps, args.batch_size, args.seed),
        test_rows=args.test_rows or None,
        options=_input_options(args),
    )


def _ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    sources = {"train": args.train, "test": args.test}
    options = InputOptions(args.format, features=args.features)
    line_format = options.line_format(spark, args.train, args.test)
    ingested = ingest_csv(spark, sources, args.tables, args.load, line_format)
    rows = [
        (name, paths.table_path, paths.quarantine_path)
        for name, paths in ingested.items()
    ]
    return create_local_dataframe(
        spark, rows, "dataset string, table_path string, quarantine_path string"
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return discover_queries()[args.name](spark, args.data_dir)
