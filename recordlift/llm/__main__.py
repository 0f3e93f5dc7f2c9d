"""Run a built-in corpus job and write its result: ``python -m recordlift.llm JOB --data DIR --save DIR``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from recordlift.llm import jobs
from recordlift.session import build_session
from recordlift.storage import scratch_scope

JOBS = (
    jobs.url_verdicts,
    jobs.quality_verdicts,
    jobs.toxicity_scores,
    jobs.license_notices,
    jobs.near_duplicate_groups,
    jobs.nearest_neighbours,
    jobs.source_mix,
    jobs.unigram_token_counts,
    jobs.packed_sequences,
    jobs.formatted_chats,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, write its result and clean up its scratch tables."""
    args = _build_parser().parse_args(argv)
    spark = build_session()
    with scratch_scope(spark):
        args.job(spark, args.data).write.parquet(args.save)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m recordlift.llm", description="Prepare a text corpus on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.split("\n\n")[0], description=job.__doc__
        )
        subparser.add_argument(
            "--data", required=True, help="the folder with the job's tables"
        )
        subparser.add_argument(
            "--save",
            required=True,
            help="a new folder to write the result to, as Parquet",
        )
        subparser.set_defaults(job=job)
    return parser


if __name__ == "__main__":
    main()
