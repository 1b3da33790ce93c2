"""Command-line entry point: ``python -m dutylens.llm JOB DATA_DIR OUTPUT``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from dutylens.llm import jobs
from dutylens.session import build_session
from dutylens.workspace import scratch_scope

_JOBS = (
    jobs.personal_data,
    jobs.exact_duplicates,
    jobs.near_duplicates,
    jobs.repeated_passages,
    jobs.quality_scores,
    jobs.source_mix,
    jobs.sentence_pieces,
    jobs.document_shards,
    jobs.archived_pages,
    jobs.nearest_embeddings,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and write its result as Parquet to ``OUTPUT/result``, which must not exist yet."""
    parser = argparse.ArgumentParser(
        prog="dutylens.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in _JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.partition("\n")[0]
        )
        subparser.add_argument(
            "data_dir", help="folder with the tables, each as <name>.parquet"
        )
        subparser.add_argument(
            "output", help="absolute path or URI of the folder that receives the result"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    job_kwargs = {"output_dir": args.output} if args.job is jobs.archived_pages else {}
    with scratch_scope():
        args.job(build_session(), args.data_dir, **job_kwargs).write.parquet(
            f"{args.output}/result"
        )


if __name__ == "__main__":
    main()
