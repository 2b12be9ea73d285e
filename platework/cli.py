"""Run dataset jobs and named queries from the command line."""

import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from platework import storage
from platework.errors import NothingToProcessError
from platework.functions.boxes import TARGET_SIZE, Size
from platework.functions.paths import SEGMENTATION_FOLDER
from platework.jobs import batches, datasets, payloads, reports, store
from platework.operators import batching, outputs
from platework.operators.samples import OutputConfig
from platework.plans import named_queries
from platework.session import build_session
from platework.sources.collection import Collection, from_inventory, open_collection
from platework.sources.folders import list_objects
from platework.sources.tables import save_table
from platework.streaming.datasets import start_preparation_stream
from platework.streaming.sources import stream_annotation_folder, stream_uploads

type Command = Callable[[SparkSession, Namespace], None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code, which is 1 if the input is missing or empty.

    Failed samples are reported but do not affect the exit code.
    """
    args = _build_parser().parse_args(argv)
    try:
        args.run(build_session(), args)
    except (NothingToProcessError, FileNotFoundError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _run_prepare(spark: SparkSession, args: Namespace) -> None:
    """Write a collection's datasets in a single pass."""
    collection = _load_collection(spark, args)
    print(
        datasets.prepare_collection(
            collection, args.output, _build_recipe(args), args.outcomes
        )
    )


def _run_batches(spark: SparkSession, args: Namespace) -> None:
    """Write the datasets in consecutive batches, skipping those completed by a previous run."""
    report = batches.prepare_in_batches(
        _load_collection(spark, args),
        args.output,
        args.ledger,
        args.batch_size,
        _build_recipe(args),
        args.outcomes,
    )
    print(report)


def _run_splits(spark: SparkSession, args: Namespace) -> None:
    """Write the datasets for some or all of a collection's seeded random splits."""
    report = batches.prepare_in_splits(
        _load_collection(spark, args),
        args.output,
        args.weights,
        args.seed,
        args.only,
        _build_recipe(args),
        args.outcomes,
    )
    print(report)


def _run_resume(spark: SparkSession, args: Namespace) -> None:
    """Prepare only the samples whose outputs are missing, incomplete or older than their sources."""
    storage.make_folder(spark, args.output)
    existing_outputs_df = list_objects(spark, args.output, SEGMENTATION_FOLDER)
    locations = (args.input, args.prefix, args.output)
    print(
        datasets.resume_pending(
            spark, *locations, existing_outputs_df, _build_recipe(args), args.outcomes
        )
    )


def _run_prepare_packed(spark: SparkSession, args: Namespace) -> None:
    """Write the datasets from a table created by the pack command."""
    locations = (args.input, args.output)
    print(
        datasets.prepare_sample_table(
            spark, *locations, _build_recipe(args), args.outcomes
        )
    )


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    """Write the datasets as annotations arrive."""
    if args.inbox:
        stream_df = stream_uploads(spark, args.inbox, args.manifests)
    else:
        stream_df = stream_annotation_folder(spark, args.input, args.batch_size)
    locations = (args.input, args.output, args.outcomes, args.checkpoint)
    start_preparation_stream(
        stream_df, *locations, _build_recipe(args), args.every
    ).awaitTermination()


def _run_check(spark: SparkSession, args: Namespace) -> None:
    """Validate every file listed in a run's outcomes and count the findings by type."""
    outcomes_df = spark.read.parquet(storage.escape_glob(args.outcomes))
    findings_df = outputs.validate_outputs(outcomes_df, args.output, args.target_size)
    if args.save:
        findings_df = save_table(findings_df, args.save)
    example = F.min("output_key").alias("example")
    findings_df.groupBy("finding").agg(F.count("*").alias("n_files"), example).show(
        truncate=False
    )


def _run_crop_table(spark: SparkSession, args: Namespace) -> None:
    """Save all crops as one Parquet table partitioned by class."""
    print(
        payloads.save_crop_table(_load_collection(spark, args), args.output).count(),
        "crops",
    )


def _run_inventory(spark: SparkSession, args: Namespace) -> None:
    """Save a folder or bucket listing as a table with the store_objects schema."""
    print(
        store.save_inventory(spark, args.input, args.output, args.prefix).count(),
        "objects",
    )


def _run_upload(spark: SparkSession, args: Namespace) -> None:
    """Upload a folder to an object store, skipping files that already exist."""
    print(
        store.upload_folder(spark, args.input, args.output, args.prefix), "files copied"
    )


def _run_pack(spark: SparkSession, args: Namespace) -> None:
    """Save a folder's annotations and their matching images as one Parquet table."""
    print(store.pack_samples(spark, args.input, args.output).count(), "samples")


def _run_flower_report(spark: SparkSession, args: Namespace) -> None:
    """Print a report on the flower measurements in a folder of CSV files."""
    reports.build_flower_report(spark, args.folder).show()


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Show the first rows of a named query, or save the full result."""
    result_df = named_queries()[args.name](spark, args.data_dir)
    if args.save:
        save_table(result_df, args.save)
    else:
        result_df.show(truncate=80)


def _load_collection(spark: SparkSession, args: Namespace) -> Collection:
    if args.inventory:
        inventory_df = spark.read.parquet(storage.escape_glob(args.inventory))
        return from_inventory(inventory_df, args.input, args.prefix).non_empty()
    return open_collection(spark, args.input, args.prefix).non_empty()


def _build_recipe(args: Namespace) -> OutputConfig:
    return OutputConfig(
        segmentation=args.datasets != "classification",
        crops=args.datasets != "segmentation",
        target_size=args.target_size,
        source_size=args.source_size,
        bicubic=args.bicubic,
    )


def _parse_size(text: str) -> Size:
    dimensions = text.split("x")
    if len(dimensions) != 2 or not all(
        dim.isdecimal() and int(dim) > 0 for dim in dimensions
    ):
        raise ArgumentTypeError(f"expected WIDTHxHEIGHT, not {text!r}")
    return int(dimensions[0]), int(dimensions[1])


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="platework", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Command, *parents: ArgumentParser
    ) -> Callable[..., object]:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser.add_argument

    io_parser = ArgumentParser(add_help=False)
    io_parser.add_argument(
        "input", help="folder or bucket of photographs and annotations"
    )
    io_parser.add_argument("output", help="where the results go")

    prefix_parser = ArgumentParser(add_help=False)
    prefix_parser.add_argument(
        "--prefix", default="", help="take only paths that start with this"
    )

    selection_parser = ArgumentParser(add_help=False, parents=[prefix_parser])
    selection_parser.add_argument(
        "--inventory", help="Parquet table of object_key values; saves listing"
    )

    config_parser = ArgumentParser(add_help=False)
    config_parser.add_argument(
        "--outcomes", required=True, help="Parquet table for each sample's outcome"
    )
    config_parser.add_argument(
        "--datasets", choices=["both", "segmentation", "classification"]
    )
    config_parser.add_argument(
        "--target-size", type=_parse_size, default=TARGET_SIZE, metavar="WxH"
    )
    config_parser.add_argument(
        "--source-size", type=_parse_size, metavar="WxH", help="default: each real size"
    )
    config_parser.add_argument(
        "--bicubic", action="store_true", help="resize sharper and slower than bilinear"
    )

    add_command("prepare", _run_prepare, io_parser, selection_parser, config_parser)
    add_command("prepare-packed", _run_prepare_packed, io_parser, config_parser)
    add_command("resume", _run_resume, io_parser, prefix_parser, config_parser)

    add_argument = add_command(
        "batches", _run_batches, io_parser, selection_parser, config_parser
    )
    add_argument(
        "--ledger", required=True, help="folder in which finished batches are recorded"
    )
    add_argument("--batch-size", type=int, default=batching.BATCH_SIZE)

    add_argument = add_command(
        "splits", _run_splits, io_parser, selection_parser, config_parser
    )
    add_argument("--weights", type=float, nargs="+", default=batching.SPLIT_WEIGHTS)
    add_argument("--seed", type=int, default=batching.SPLIT_SEED)
    add_argument(
        "--only",
        type=int,
        nargs="+",
        metavar="SPLIT",
        help="splits to run, counted from 0",
    )

    add_argument = add_command("stream", _run_stream, io_parser, config_parser)
    add_argument(
        "--checkpoint",
        required=True,
        help="folder in which the stream saves its progress",
    )
    add_argument(
        "--inbox", help="folder of upload manifests; default: watch the input folder"
    )
    add_argument(
        "--manifests", type=int, default=1, help="manifests per batch from an inbox"
    )
    add_argument(
        "--batch-size",
        type=int,
        default=batching.BATCH_SIZE,
        help="files per batch from a folder",
    )
    add_argument(
        "--every",
        help="interval such as '1 minute'; default: stop when all has been read",
    )

    add_argument = add_command("check", _run_check)
    add_argument("output", help="where the run wrote its datasets")
    add_argument("--outcomes", required=True, help="the run's table of outcomes")
    add_argument("--target-size", type=_parse_size, default=TARGET_SIZE, metavar="WxH")
    add_argument(
        "--save", metavar="LOCATION", help="replace this Parquet table with all faults"
    )

    add_command("crop-table", _run_crop_table, io_parser, selection_parser)
    add_command("inventory", _run_inventory, io_parser, prefix_parser)
    add_command("pack", _run_pack, io_parser)

    add_argument = add_command("upload", _run_upload, io_parser)
    add_argument("--prefix", default="", help="what every key in the store starts with")

    add_argument = add_command("flower-report", _run_flower_report)
    add_argument("folder")

    add_argument = add_command("query", _run_query)
    add_argument(
        "name",
        choices=sorted(named_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    add_argument("data_dir", help="folder of Parquet tables")
    add_argument(
        "--save", metavar="LOCATION", help="replace the Parquet table at this location"
    )
    return parser
