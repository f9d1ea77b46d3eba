"""Run any job from the command line: ``python -m cellweave JOB DATA_DIR [options]``."""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from cellweave.operators import (
    anchors,
    annotation,
    cell_tree,
    communication,
    copy_number,
    count_models,
    differentiation,
    graphs,
    integration,
    layouts,
    lineages,
    markers,
    quality,
    reduction,
    regulons,
    velocity,
)
from cellweave.plans import atlas, prediction, trajectories
from cellweave.sources import atlas_store, sample_folders, text_files
from cellweave.streaming import arrivals

MODULES = (
    *(sample_folders, text_files, atlas_store),
    *(quality, reduction, markers, graphs, layouts, anchors, integration, annotation),
    *(
        communication,
        count_models,
        cell_tree,
        differentiation,
        lineages,
        velocity,
        regulons,
        copy_number,
    ),
    *(atlas, prediction, trajectories, arrivals),
)
# A job is any public function whose first parameters are (spark, data_dir). The rest become CLI options.
JOBS = {
    name: function
    for module in MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cellweave", description="Single-cell RNA atlas analysis on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("%", " percent")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("data_dir")
        subparser.add_argument(
            "--result",
            help="write the job's result here as Parquet instead of showing its head",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            option = "--" + parameter.name.replace("_", "-")
            default = parameter.default
            if isinstance(default, quality.QualityThresholds):
                for field_name, value in dataclasses.asdict(default).items():
                    subparser.add_argument(
                        "--" + field_name.replace("_", "-"),
                        type=type(value),
                        default=value,
                    )
            elif isinstance(default, bool):
                subparser.add_argument(
                    option, action=argparse.BooleanOptionalAction, default=default
                )
            elif "Sequence" in str(parameter.annotation):
                subparser.add_argument(
                    option,
                    nargs="*",
                    type=type(default[0]) if default else str,
                    default=default,
                )
            else:
                subparser.add_argument(
                    option,
                    type=str if default is None else type(default),
                    default=default,
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line, run the job and write or show its result."""
    options = vars(_build_parser().parse_args(argv))
    job_name = options.pop("job")
    result_path = options.pop("result")
    if "limits" in inspect.signature(JOBS[job_name]).parameters:
        thresholds = {
            field.name: options.pop(field.name)
            for field in dataclasses.fields(quality.QualityThresholds)
        }
        options["limits"] = quality.QualityThresholds(**thresholds)

    spark = SparkSession.builder.appName(f"cellweave {job_name}").getOrCreate()
    result = JOBS[job_name](spark, **options)
    if result_path:
        result.write.parquet(result_path)
    else:
        result.show(truncate=40)


if __name__ == "__main__":
    logging.basicConfig(level=logging.INFO)
    main()
