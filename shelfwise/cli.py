"""Command-line interface: one subcommand per job, with the job's parameters as arguments.

python -m shelfwise train /data/work/25_percent --rank 20 --reg 0.1
python -m shelfwise recommend_unseen_books /data/tables --k 20 --output /data/out/unseen
"""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from shelfwise.plans import (
    auditing,
    cold_start,
    evaluation,
    experiments,
    exploration,
    fast_search,
    ingestion,
    maps,
    preparation,
    promotion,
    recommendation,
    stages,
    streams,
    training,
    tuning,
)
from shelfwise.session import get_session
from shelfwise.sources.scratch import remove_scratch

Job = Callable[..., DataFrame]

# Jobs that take explicit input and output paths.
STAGES: tuple[Job, ...] = (
    stages.ingest,
    streams.watch,
    stages.downsample,
    stages.split,
    stages.train,
    tuning.tune,
    stages.import_model,
    stages.evaluate,
    stages.export,
    stages.index,
    stages.evaluate_with_index,
    experiments.experiment,
    promotion.refresh,
    maps.draw_map,
)

_MODULES = (
    ingestion,
    auditing,
    preparation,
    training,
    recommendation,
    evaluation,
    fast_search,
    experiments,
    tuning,
    promotion,
    cold_start,
    exploration,
    maps,
    streams,
)

# Jobs that take a data directory.
JOBS: tuple[Job, ...] = tuple(
    getattr(module, name) for module in _MODULES for name in module.__all__
)


def main(
    argv: Sequence[str] | None = None, jobs: Sequence[Job] = (*STAGES, *JOBS)
) -> None:
    """Run one job, show or write its result, and clean up its scratch tables."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = options.pop("job")
    output = options.pop("output")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("shelfwise").setLevel(logging.INFO)
    try:
        result = job(get_session(f"shelfwise {job.__name__}"), **options)
        if output:
            result.write.parquet(output)
        else:
            result.show(truncate=60)
    finally:
        remove_scratch()


def build_parser(jobs: Sequence[Job] = (*STAGES, *JOBS)) -> argparse.ArgumentParser:
    """Build an argument parser from the jobs' signatures and docstrings."""
    parser = argparse.ArgumentParser(
        prog="shelfwise", description="Book recommender jobs on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in jobs:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_argument(subparser, parameter)
        subparser.add_argument(
            "--output",
            help="write the result to this new Parquet folder; default: show it",
        )
        subparser.set_defaults(job=job)
    return parser


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    annotation = parameter.annotation
    if parameter.kind is not parameter.KEYWORD_ONLY:
        parser.add_argument(parameter.name)
    elif parameter.name in ("workspace", "target"):
        # Required because the job would otherwise write its outputs to scratch space, which is deleted on exit.
        parser.add_argument(
            flag, required=True, help="the folder in which the job keeps its outputs"
        )
    elif annotation is bool:
        parser.add_argument(flag, action="store_true")
    else:
        parser.add_argument(
            flag,
            type=(typing.get_args(annotation) or [annotation])[0],
            nargs="+" if typing.get_origin(annotation) is Sequence else None,
            default=parameter.default,
            help="default: %(default)s",
        )
