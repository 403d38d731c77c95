"""Run a built-in job on a directory of input tables. With no arguments, list the available jobs."""

import argparse
from collections.abc import Sequence

from tallyhouse.jobs.listing import JOBS, get_job_description
from tallyhouse.session import build_session


def main(arguments: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m tallyhouse.jobs", description=__doc__
    )
    parser.add_argument("job", nargs="?", choices=JOBS, metavar="job")
    parser.add_argument(
        "data_dir", nargs="?", help="holds one <table>.parquet per input table"
    )
    parser.add_argument(
        "--output", help="a new folder for the result as Parquet; else it is shown"
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit gives it"
    )
    args = parser.parse_args(arguments)

    if args.job is None:
        for name in JOBS:
            print(f"{name:30} {get_job_description(name)}")
        return
    if args.data_dir is None:
        parser.error("a job needs a folder of input tables")
    result = JOBS[args.job](build_session(args.master), args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


if __name__ == "__main__":
    main()
