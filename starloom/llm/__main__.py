"""Run one corpus job on a folder of tables and write its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from starloom.llm import queries
from starloom.session import build_session

JOBS = (
    queries.bpe_round_trip,
    queries.token_counts,
    queries.quality_rules,
    queries.quality_classifier,
    queries.lm_scoring,
    queries.personal_data,
    queries.url_filter,
    queries.simhash_dedup,
    queries.nearest_neighbours,
    queries.sequence_packing,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m starloom.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        job_parser = subparsers.add_parser(
            job.__name__, help=inspect.getdoc(job), description=inspect.getdoc(job)
        )
        job_parser.add_argument("data_dir", help="the folder of <table>.parquet")
        job_parser.add_argument("output", help="a folder that does not exist yet")
        job_parser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
