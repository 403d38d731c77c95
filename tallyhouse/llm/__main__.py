"""Run one corpus job on a folder of Parquet tables, and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from tallyhouse.llm import jobs
from tallyhouse.session import build_session

JOBS = (
    jobs.page_texts,
    jobs.secret_candidates,
    jobs.secret_findings,
    jobs.document_token_counts,
    jobs.exact_duplicates,
    jobs.near_duplicates,
    jobs.duplicate_embeddings,
    jobs.shared_passages,
    jobs.quality_scores,
    jobs.source_mix,
    jobs.packed_pieces,
)


def main(arguments: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m tallyhouse.llm", description=__doc__
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit gives it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "folder", help="holds one <table>.parquet per input table"
        )
        subparser.add_argument("output", help="a folder that does not exist yet")
        subparser.set_defaults(job=job)
    args = parser.parse_args(arguments)
    args.job(build_session(args.master), args.folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
