"""Clean, summarise and score CSV files of turbine readings, and publish four tables."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from dataclasses import asdict, fields

from pyspark.errors import AnalysisException

from windrow.config import DEFAULT_CONFIG, JobConfig
from windrow.functions.expressions import validate_identifier
from windrow.plans.publish import run
from windrow.runtime import session_builder, shared_folder, tune_shuffle_partitions
from windrow.sources.csv_files import total_bytes
from windrow.sources.folders import scratch_folder
from windrow.sources.warehouse import DEFAULT_DATABASE, Warehouse


def parse(argv: Sequence[str] | None = None) -> tuple[argparse.Namespace, JobConfig]:
    """Parse CLI arguments and build the job config, exiting before Spark starts if invalid."""
    parser = argparse.ArgumentParser(prog="windrow", description=__doc__)
    io_group = parser.add_argument_group("input and output")
    io_group.add_argument(
        "--input", nargs="+", required=True, help="files, folders or globs"
    )
    io_group.add_argument(
        "--file-names", action="store_true", help="record file names, not paths"
    )
    io_group.add_argument(
        "--warehouse-dir", help="default: the session's warehouse folder"
    )
    io_group.add_argument(
        "--database", default=DEFAULT_DATABASE, help="default: %(default)s"
    )
    io_group.add_argument(
        "--keep-other-dates",
        action="store_true",
        help="replace only the dates of this run",
    )

    rules_group = parser.add_argument_group("rules")
    for flag, value_type, help_text in (
        ("--start-date", str, "first UTC date to process"),
        ("--end-date", str, "last UTC date to process"),
        ("--max-wind-speed-mps", float, "highest believable speed (%(default)s)"),
        ("--rated-power-mw", float, "highest possible power (%(default)s)"),
        (
            "--anomaly-threshold",
            float,
            "standard deviations from the fleet (%(default)s)",
        ),
    ):
        rules_group.add_argument(flag, type=value_type, help=help_text)
    rules_group.add_argument(
        "--approximate-medians", action="store_true", help="impute from sketches"
    )
    parser.set_defaults(**asdict(DEFAULT_CONFIG))

    args = parser.parse_args(argv)
    try:
        validate_identifier(args.database, "database")
        config = JobConfig(*(getattr(args, field.name) for field in fields(JobConfig)))
    except ValueError as error:
        parser.error(str(error))
    if args.keep_other_dates and not config.period.is_closed:
        parser.error("--keep-other-dates needs --start-date and --end-date")
    return args, config


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job in its own Spark session and clean up checkpoints on exit."""
    args, config = parse(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("windrow").setLevel(logging.INFO)
    # Inputs are plain files, and checking a glob for file sink metadata only logs a stack trace.
    builder = session_builder().config(
        "spark.sql.streaming.fileStreamSink.ignoreMetadata", "true"
    )
    with builder.getOrCreate() as spark, scratch_folder(
        spark, shared_folder(spark)
    ) as checkpoint_dir:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
        try:
            tune_shuffle_partitions(spark, total_bytes(spark, args.input))
            run(
                spark,
                args.input,
                config,
                Warehouse(spark, args.warehouse_dir, args.database),
                keep_other_dates=args.keep_other_dates,
                full_paths=not args.file_names,
            )
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            raise SystemExit(f"windrow: error: {error}") from None
