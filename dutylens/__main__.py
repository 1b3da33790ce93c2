"""Command-line interface: ``python -m dutylens run|uploads|audit INPUT OUTPUT``."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Sequence
from dataclasses import asdict

from dutylens import production
from dutylens.config import (
    ALGORITHMS,
    DEFAULT_SETTINGS,
    InjectionSettings,
    ModelSettings,
    Settings,
)
from dutylens.operators.cleaning import MissingColumnsError
from dutylens.session import build_session
from dutylens.sources.csv_files import MalformedCsvError, audit_records
from dutylens.sources.csv_records import read_file_records
from dutylens.sources.uploads import parse_folder


def _build_parser() -> argparse.ArgumentParser:
    path_parser = argparse.ArgumentParser(add_help=False)
    path_parser.add_argument("input", help="file or folder to read")
    path_parser.add_argument(
        "output",
        type=lambda path: path.rstrip("/"),
        help="folder that receives the results",
    )
    strict_parser = argparse.ArgumentParser(add_help=False)
    strict_parser.add_argument(
        "--strict",
        action="store_true",
        help="fail on a malformed CSV record, writing nothing",
    )
    scoring_parser = argparse.ArgumentParser(add_help=False, parents=[path_parser])
    scoring_parser.add_argument(
        "--flagged-share", type=float, default=DEFAULT_SETTINGS.flagged_share
    )
    scoring_parser.add_argument(
        "--peer-keys", nargs="+", default=DEFAULT_SETTINGS.peer_keys
    )
    scoring_parser.add_argument(
        "--algorithm", choices=ALGORITHMS, default=DEFAULT_SETTINGS.model.algorithm
    )
    scoring_parser.add_argument(
        "--trees", type=int, default=DEFAULT_SETTINGS.model.trees
    )
    scoring_parser.add_argument(
        "--use-dates", action="store_true", help="give the model the date parts"
    )
    scoring_parser.add_argument("--seed", type=int, default=DEFAULT_SETTINGS.model.seed)

    parser = argparse.ArgumentParser(
        prog="dutylens", description="Flag risky customs declarations."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    run_parser = subparsers.add_parser(
        "run",
        parents=[scoring_parser, strict_parser],
        help="score a table and measure the detector",
    )
    run_parser.add_argument(
        "--format", choices=("parquet", "csv"), help="by default, the content decides"
    )
    subparsers.add_parser(
        "uploads", parents=[scoring_parser], help="score CSV files of differing layouts"
    )
    subparsers.add_parser(
        "audit",
        parents=[path_parser, strict_parser],
        help="check every record of CSV files",
    )
    return parser


def _settings(args: argparse.Namespace) -> Settings:
    return Settings(
        peer_keys=tuple(args.peer_keys),
        flagged_share=args.flagged_share,
        model=ModelSettings(
            args.algorithm, trees=args.trees, seed=args.seed, use_dates=args.use_dates
        ),
        injection=InjectionSettings(seed=args.seed),
    )


def _run_command(args: argparse.Namespace, settings: Settings) -> dict:
    spark = build_session()
    if args.command == "audit":
        audit_df = audit_records(
            read_file_records(spark, args.input)[0], args.output, args.strict
        )
        return dict(audit_df.groupBy("status").count().collect())
    if args.command == "uploads":
        export = production.export_uploads(
            parse_folder(spark, args.input), args.output, settings
        )
        return {"rows_scored": export.scores.row_count, "output": export.path}
    return asdict(
        production.run(
            spark, args.input, args.output, settings, args.format, args.strict
        )
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested command and print its summary as JSON."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        settings = DEFAULT_SETTINGS if args.command == "audit" else _settings(args)
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("dutylens").setLevel(logging.INFO)
    try:
        print(json.dumps(_run_command(args, settings), indent=2))
    except (MissingColumnsError, MalformedCsvError) as error:
        parser.error(str(error))


if __name__ == "__main__":
    main()
