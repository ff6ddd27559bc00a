"""The command line: `python -m tillwise JOB INPUT_FOLDER [--output-folder FOLDER] [options of the job]`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from tillwise.plans.churn import jobs as churn
from tillwise.plans.experiment import jobs as experiment
from tillwise.plans.fares import jobs as fares
from tillwise.plans.households import jobs as households
from tillwise.plans.marketplace import jobs as marketplace
from tillwise.plans.quality import jobs as quality
from tillwise.plans.rfm import jobs as rfm
from tillwise.plans.sales import jobs as sales
from tillwise.plans.shop import jobs as shop
from tillwise.session import build_session
from tillwise.sources.output import Output
from tillwise.streaming import jobs as streaming

Job = Callable[..., DataFrame]

_OUTPUT_PARAMETER = "output_folder"


def all_jobs() -> dict[str, Job]:
    """Return all public functions defined in the `jobs` modules, keyed by name."""
    modules = (
        sales,
        marketplace,
        shop,
        churn,
        rfm,
        households,
        fares,
        experiment,
        quality,
        streaming,
    )
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def _infer_argument_options(default: object) -> dict[str, object]:
    """Infer the `add_argument` options for a job parameter from its default value."""
    if isinstance(default, bool):
        return {"action": argparse.BooleanOptionalAction}
    if isinstance(default, date):
        return {"type": date.fromisoformat}
    if isinstance(default, tuple | range):
        return {"type": type(default[0]), "nargs": "+"}
    return {"type": str if default is None else type(default)}


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillwise", description="Run one analytics job on a folder of tables."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("folder", help="the folder of input tables")
        # Published tables need a durable location, and a stream cannot resume from temporary storage.
        writes_output = _OUTPUT_PARAMETER in inspect.signature(job).parameters
        subparser.add_argument(
            "--output-folder",
            required=writes_output,
            help="where to publish the result",
        )
        for param in inspect.signature(job).parameters.values():
            if param.default is not param.empty and param.name != _OUTPUT_PARAMETER:
                flag = "--" + param.name.replace("_", "-")
                argument_options = _infer_argument_options(param.default)
                subparser.add_argument(
                    flag,
                    default=param.default,
                    help="default: %(default)s",
                    **argument_options
                )
    return parser


def main(argv: Sequence[str] | None = None, jobs: dict[str, Job] | None = None) -> None:
    """Run the selected job, write its result if an output folder is given, and print the first rows."""
    jobs = jobs or all_jobs()
    options = vars(_build_parser(jobs).parse_args(argv))
    job_name = options.pop("job")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillwise").setLevel(logging.INFO)

    spark = build_session()
    writes_output = _OUTPUT_PARAMETER in inspect.signature(jobs[job_name]).parameters
    output_folder = None if writes_output else options.pop(_OUTPUT_PARAMETER)
    result = jobs[job_name](spark, **options)
    if output_folder:
        result = Output(spark, output_folder).write(job_name, result)
    result.show()
