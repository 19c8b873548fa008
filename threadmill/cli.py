"""Command-line interface to list jobs, run a single job, or run the pipeline stages."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from threadmill.catalog import Job, all_jobs
from threadmill.functions.people import BOTS
from threadmill.plans.stages import STAGES, run_stages
from threadmill.session import build_session


def _pair(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--data", required=True, help="the folder with the crawler's tables"
    )
    common_parser.add_argument(
        "--master", help="a Spark master; leave out under spark-submit"
    )
    common_parser.add_argument(
        "--conf",
        type=_pair,
        action="append",
        default=[],
        help="a Spark setting, as NAME=VALUE",
    )

    parser = argparse.ArgumentParser(
        prog="threadmill", description="Issue-tracker analytics."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")

    job_parser = subparsers.add_parser(
        "job", parents=[common_parser], help="run one job"
    )
    job_parser.add_argument("name", help="a name that `list` shows")
    job_parser.add_argument(
        "--out", help="where the job keeps its tables; default: a scratch folder"
    )
    job_parser.add_argument(
        "--save", help="write the result to this new Parquet folder"
    )
    job_parser.add_argument(
        "--set",
        type=_pair,
        action="append",
        default=[],
        help="a job parameter, as NAME=VALUE",
    )

    stages_parser = subparsers.add_parser(
        "stages", parents=[common_parser], help="run or resume the stages"
    )
    stages_parser.add_argument(
        "--out", required=True, help="where the stages keep their tables"
    )
    stages_parser.add_argument(
        "--only", nargs="+", choices=STAGES, default=STAGES, help="these stages"
    )
    stages_parser.add_argument(
        "--repos", nargs="+", help="these repos, as owner/name; default: all"
    )
    stages_parser.add_argument(
        "--bots", nargs="*", default=BOTS, help="the logins to leave out"
    )
    stages_parser.add_argument(
        "--force", action="store_true", help="run finished stages again"
    )
    return parser


def parse_job_arguments(
    job: Job, raw_args: Sequence[tuple[str, str]]
) -> dict[str, object]:
    """Parse `--set` values by parameter type: strings as is, datetimes as ISO, others as JSON."""
    parameters = dict(list(inspect.signature(job).parameters.items())[2:])
    job_kwargs = {}
    for name, raw_value in raw_args:
        if name not in parameters:
            valid_names = ", ".join(parameters) or "none"
            raise ValueError(
                f"{job.__name__} has no parameter {name}; it has: {valid_names}"
            )
        expected_type = parameters[name].annotation
        if expected_type is datetime:
            timestamp = datetime.fromisoformat(raw_value)
            job_kwargs[name] = (
                timestamp
                if timestamp.tzinfo
                else timestamp.replace(tzinfo=timezone.utc)
            )
        else:
            job_kwargs[name] = (
                raw_value
                if expected_type in (str, str | None)
                else json.loads(raw_value)
            )
    return job_kwargs


def _create_session(options: argparse.Namespace) -> SparkSession:
    logging.basicConfig(format="%(message)s")
    logging.getLogger("threadmill").setLevel(logging.INFO)
    return build_session(options.master, dict(options.conf))


def _list_jobs() -> None:
    summaries = {
        name: inspect.getdoc(job).splitlines()[0] for name, job in all_jobs().items()
    }
    print("\n".join(f"{name:33}{summary}" for name, summary in summaries.items()))


def _run_job(parser: argparse.ArgumentParser, options: argparse.Namespace) -> None:
    job = all_jobs().get(options.name)
    if job is None:
        parser.error(f"no job named {options.name}; see `threadmill list`")
    try:
        out_dir_args = [("out_dir", options.out)] if options.out else []
        job_kwargs = parse_job_arguments(job, [*options.set, *out_dir_args])
    except ValueError as error:
        parser.error(str(error))
    result_df = job(_create_session(options), options.data, **job_kwargs)
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show()


def _run_stages(options: argparse.Namespace) -> None:
    reports = run_stages(
        _create_session(options),
        options.data,
        options.out,
        stages=options.only,
        repos=options.repos,
        bots=options.bots,
        force=options.force,
    )
    print(f"{'stage':14}{'read':>14}{'written':>14}{'rejected':>14}")
    for report in reports:
        counts = f"{report.n_read:14,}{report.n_written:14,}{report.n_rejected:14,}"
        print(f"{report.stage:14}{counts}{'  (skipped)' if report.skipped else ''}")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        _list_jobs()
    elif options.command == "job":
        _run_job(parser, options)
    else:
        _run_stages(options)
