"""Command-line entry point. Run with ``python -m widthwise`` or pass this file to ``spark-submit``."""

import argparse
import importlib
import logging
import os
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from widthwise.layout import LayoutError, Mode
from widthwise.plans.configured_run import RunOptions, RunResult, run_configs
from widthwise.sources.collection import (
    Collection,
    FolderCollection,
    mongodb_collection,
)
from widthwise.sources.layout_files import load_layout
from widthwise.sources.storage import overwrite, releasing_steps
from widthwise.sources.text_files import UnreadableFileError


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="widthwise")
    subparsers = parser.add_subparsers(required=True)

    run_parser = subparsers.add_parser(
        "run", help="load fixed-width files as configuration files describe"
    )
    run_parser.add_argument("configs", nargs="+", metavar="CONFIG")
    run_parser.add_argument(
        "--base", help="the folder below which relative paths in a configuration lie"
    )
    run_parser.add_argument(
        "--mode", type=Mode, choices=list(Mode), default=Mode.DOCUMENTED
    )
    run_parser.add_argument(
        "--record-type", help="the record type to read, instead of the layout's first"
    )
    run_parser.add_argument("--charset", default="UTF-8")
    run_parser.add_argument(
        "--lenient", action="store_true", help="skip rules that cannot be read"
    )
    run_parser.add_argument(
        "--line-numbers",
        action="store_true",
        help="give each row of the audit its line in the file",
    )
    target_group = run_parser.add_mutually_exclusive_group()
    target_group.add_argument(
        "--collection-folder", help="append gold to a collection in this folder"
    )
    target_group.add_argument(
        "--mongodb",
        nargs=2,
        metavar=("DATABASE", "COLLECTION"),
        help="append gold to this collection, on the server that MONGODB_URI names",
    )
    run_parser.set_defaults(command=_run)

    check_parser = subparsers.add_parser(
        "check-layout", help="say whether layout files are sound"
    )
    check_parser.add_argument("layouts", nargs="+", metavar="LAYOUT")
    check_parser.set_defaults(command=_check_layouts)

    job_parser = subparsers.add_parser(
        "job", help="run a job on a data folder and write its result"
    )
    job_parser.add_argument("job", help="for example quality.rule_reports.rule_summary")
    job_parser.add_argument("data_dir")
    job_parser.add_argument("result", help="the Parquet table to replace")
    job_parser.add_argument(
        "--output", help="where a job that keeps tables of its own puts them"
    )
    job_parser.set_defaults(command=_run_job)
    return parser


def _get_collection(spark: SparkSession, args: argparse.Namespace) -> Collection | None:
    if args.mongodb:
        return mongodb_collection(os.environ["MONGODB_URI"], *args.mongodb)
    if args.collection_folder:
        return FolderCollection(spark, args.collection_folder)
    return None


def _run(spark: SparkSession, args: argparse.Namespace) -> bool:
    options = RunOptions(
        args.base,
        args.mode,
        args.record_type,
        args.charset,
        args.lenient,
        args.line_numbers,
    )
    results = run_configs(spark, args.configs, _get_collection(spark, args), options)
    failed_paths = [
        path for path, result in results.items() if not isinstance(result, RunResult)
    ]
    for path in failed_paths:
        print(f"{path} did not finish: {results[path]}", file=sys.stderr)
    return not failed_paths


def _check_layouts(spark: SparkSession, args: argparse.Namespace) -> bool:
    all_valid = True
    for path in args.layouts:
        try:
            load_layout(spark, path)
            print(f"{path} is sound")
        except (LayoutError, UnreadableFileError) as error:
            print(error)
            all_valid = False
    return all_valid


def _run_job(spark: SparkSession, args: argparse.Namespace) -> bool:
    module_name, _, function_name = f"widthwise.{args.job}".rpartition(".")
    job = getattr(importlib.import_module(module_name), function_name)
    job_kwargs = {"output": args.output} if args.output else {}
    with releasing_steps(spark):
        overwrite(job(spark, args.data_dir, **job_kwargs), args.result)
    return True


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s - %(levelname)s - %(message)s")
    logging.getLogger("widthwise").setLevel(logging.INFO)
    return 0 if args.command(SparkSession.builder.getOrCreate(), args) else 1


if __name__ == "__main__":
    sys.exit(main())
