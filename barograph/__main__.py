"""Command-line entry point: ``python -m barograph JOB DATA_DIR [OUTPUT_DIR]``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from barograph.jobs import JOBS
from barograph.runtime import session_builder
from barograph.storage.outputs import write_parquet

Job = Callable[..., DataFrame]

# CLI options forwarded as keyword arguments. The job must have a parameter of the same name.
_JOB_OPTIONS = ("geos", "start", "day_forms", "strict")


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    summaries = (
        f"  {name}\n      {inspect.getdoc(job).splitlines()[0]}"
        for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        prog="barograph",
        description="Run one job on Spark over a folder of tables.",
        epilog="jobs:\n" + "\n".join(summaries),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument(
        "data_dir",
        metavar="DATA_DIR",
        help="folder of raw Parquet tables, or a landing folder",
    )
    parser.add_argument(
        "output_dir",
        metavar="OUTPUT_DIR",
        nargs="?",
        help="where to save; if left out, show some rows",
    )
    parser.add_argument(
        "--keep-result",
        action="store_true",
        help="for a job that saves files itself, also save the rows it returns",
    )
    parser.add_argument(
        "--geo",
        dest="geos",
        action="append",
        metavar="GEO",
        help="only this geo; may be repeated",
    )
    parser.add_argument(
        "--start",
        type=date.fromisoformat,
        help="the first day that counts, as YYYY-MM-DD",
    )
    parser.add_argument(
        "--day-form",
        dest="day_forms",
        action="append",
        metavar="FORM",
        help="such as dd/MM/yyyy; may be repeated",
    )
    parser.add_argument(
        "--strict",
        action="store_true",
        default=None,
        help="fail if a report finds anything",
    )
    return parser


def run_job(
    spark: SparkSession,
    job: Job,
    data_dir: str,
    output_dir: str | None,
    keep_result: bool = False,
    **options: Any,
) -> None:
    """Run a job and show or save its result. Unless the job writes its own output, save it as Parquet by job name."""
    job_name = job.__name__
    if output_dir is None:
        job(spark, data_dir, **options).show(truncate=40)
    elif "output_dir" in inspect.signature(job).parameters:
        result = job(spark, data_dir, output_dir, **options)
        if keep_result:
            write_parquet(result, output_dir, f"{job_name}_result")
    else:
        write_parquet(job(spark, data_dir, **options), output_dir, job_name)


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    options = {
        name: value
        for name in _JOB_OPTIONS
        if (value := getattr(args, name)) is not None
    }
    if (
        unsupported := options.keys()
        - inspect.signature(jobs[args.job]).parameters.keys()
    ):
        parser.error(f"{args.job} takes no {' or '.join(sorted(unsupported))}")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("barograph").setLevel(logging.INFO)
    spark = session_builder().getOrCreate()
    run_job(
        spark,
        jobs[args.job],
        args.data_dir,
        args.output_dir,
        args.keep_result,
        **options,
    )


if __name__ == "__main__":
    main()
