"""Count triangles in edge files, and report on streams of integers."""

import argparse
import logging
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from trisketch.arguments import ItemRange
from trisketch.functions.coloring import draw_hashes
from trisketch.functions.sketching import SketchShape
from trisketch.jobs.frequencies import STREAM_LENGTH, FrequencyJob
from trisketch.jobs.triangles import (
    ESTIMATE,
    EXACT,
    compare_estimators_job,
    edge_file_overlap_job,
    load_edge_files,
    triangle_job,
)
from trisketch.plans.scratch import scratch_path
from trisketch.queries.catalog import all_queries
from trisketch.sources.edge_files import read_edge_lines, validate_edge_lines
from trisketch.sources.filesystem import require_paths_absent
from trisketch.sources.item_streams import get_source_options, open_feed
from trisketch.sources.tables import write_table
from trisketch.streaming.frequencies import FeedHistograms
from trisketch.streaming.job import StreamJob
from trisketch.streaming.spool import Spool

_MAX_DISPLAY_ROWS = 20
_BATCH_BYTES = 256 << 20
_NON_JOB_ARGS = ("command", "verbose")


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print its arguments and results, truncated when ``--output`` is set."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.verbose:
        logging.basicConfig(format="%(asctime)s %(message)s")
        logging.getLogger("trisketch").setLevel(logging.INFO)
    spark = SparkSession.builder.appName("trisketch").getOrCreate()
    start_time = time.monotonic()
    output = args.output or scratch_path(spark, "output")
    try:
        require_paths_absent(spark, output)
        tables = args.command(spark, args, output)
    except (ValueError, FileNotFoundError, FileExistsError) as exc:
        parser.error(str(exc))
    non_null_args = {
        name: value for name, value in vars(args).items() if value is not None
    }
    print(
        *(
            f"{name}={value}"
            for name, value in non_null_args.items()
            if name not in _NON_JOB_ARGS
        )
    )
    for table in tables:
        print(*table.columns, sep="\t")
        for row in (
            table.head(_MAX_DISPLAY_ROWS) if args.output else table.toLocalIterator()
        ):
            print(*row, sep="\t")
    print(f"took {time.monotonic() - start_time:.1f} s")


def _run_compare(
    spark: SparkSession, args: argparse.Namespace, output: str
) -> list[DataFrame]:
    hashes = draw_hashes(args.runs, args.seed)
    return [
        compare_estimators_job(spark, args.path, output, args.colors, hashes, args.seed)
    ]


def _run_triangles(
    spark: SparkSession, args: argparse.Namespace, output: str
) -> list[DataFrame]:
    return [
        triangle_job(
            spark, args.colors, args.runs, args.flag, args.path, output, args.seed
        )
    ]


def _run_validate(
    spark: SparkSession, args: argparse.Namespace, output: str
) -> list[DataFrame]:
    return [write_table(validate_edge_lines(read_edge_lines(spark, args.path)), output)]


def _load(
    spark: SparkSession, args: argparse.Namespace, output: str
) -> list[DataFrame]:
    return list(load_edge_files(spark, args.path, output))


def _run_overlap(
    spark: SparkSession, args: argparse.Namespace, output: str
) -> list[DataFrame]:
    return [edge_file_overlap_job(spark, args.path, output)]


def _run_frequencies(
    spark: SparkSession, args: argparse.Namespace, output: str
) -> list[DataFrame]:
    job = FrequencyJob(
        spark,
        args.state or scratch_path(spark, "frequency-job"),
        SketchShape(args.depth, args.width, args.seed),
        ItemRange(args.left, args.right),
        args.k,
        args.threshold,
    )
    _consume_feed(job, args)
    top_items_df = job.write_top_items(f"{output}/top-items").orderBy("rank")
    return [top_items_df, job.write_report(f"{output}/report")]


def _run_histograms(
    spark: SparkSession, args: argparse.Namespace, output: str
) -> list[DataFrame]:
    job = FeedHistograms(spark, args.state, ItemRange(args.left, args.right))
    _consume_feed(job, args)
    return [write_table(job.result(), output)]


def _consume_feed(job: StreamJob, args: argparse.Namespace) -> None:
    feed = open_feed(job.spark, args.feed, args.batch_bytes)
    trigger_interval = None if args.drain else "1 second"
    if args.spool or get_source_options(args.feed)[0] == "socket":
        Spool(job.spark, f"{job.folder}/spool").serve(feed, job, trigger_interval)
    else:
        job.run(feed, trigger_interval)


def _run_query(
    spark: SparkSession, args: argparse.Namespace, output: str
) -> list[DataFrame]:
    return [write_table(all_queries()[args.name](spark, args.data_dir), output)]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="trisketch", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler, summary: str, epilog: str | None = None):
        subparser = subparsers.add_parser(
            name,
            help=summary,
            description=summary,
            epilog=epilog,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(command=handler)
        subparser.add_argument(
            "--output", help="a new folder in which to keep the result"
        )
        subparser.add_argument(
            "--verbose", action="store_true", help="log each step as it ends"
        )
        return subparser.add_argument

    path_help = "a file or folder of u,v lines, or a folder of dataset=NAME folders"
    for name, handler, summary in (
        (
            "compare",
            _run_compare,
            "set the colouring estimate beside the edge-splitting estimate",
        ),
        ("triangles", _run_triangles, "estimate the triangles or count them exactly"),
    ):
        add_arg = add_command(name, handler, summary)
        add_arg("colors", type=int, help="number of colours")
        add_arg("runs", type=int, help="colourings to take the median of")
        if handler is _run_triangles:
            add_arg(
                "flag",
                type=int,
                choices=(ESTIMATE, EXACT),
                help="0 to estimate, 1 to count",
            )
        add_arg("path", help=path_help)
        add_arg("--seed", type=int, default=0, help="picks the random samples")

    for name, handler, summary in (
        ("validate", _run_validate, "tell whether edge files will load"),
        ("load", _load, "write edge files as a typed table and a quarantine"),
        (
            "overlap",
            _run_overlap,
            "tell what edge files share, and what merging them would close",
        ),
    ):
        add_command(name, handler, summary)("path", help=path_help)

    def add_feed_args(add_arg) -> None:
        add_arg("feed", help="tcp://host:port, or a folder in which text files appear")
        add_arg(
            "--drain",
            action="store_true",
            help="stop when the folder has no more files",
        )
        add_arg(
            "--batch-bytes",
            type=int,
            default=_BATCH_BYTES,
            help="of a folder's files per batch",
        )
        add_arg(
            "--spool",
            action="store_true",
            help="take the folder as a feed that cannot replay",
        )

    add_arg = add_command(
        "histograms", _run_histograms, "keep a stream's histograms and length"
    )
    add_arg("left", type=int, help="least item of interest")
    add_arg("right", type=int, help="greatest item of interest")
    add_feed_args(add_arg)
    add_arg(
        "state", help="a folder for the counts of each second; give it again to resume"
    )

    add_arg = add_command(
        "frequencies", _run_frequencies, "hold a count sketch against a stream"
    )
    add_arg("depth", type=int, help="rows of the sketch")
    add_arg("width", type=int, help="buckets per row")
    add_arg("left", type=int, help="least item of interest")
    add_arg("right", type=int, help="greatest item of interest")
    add_arg("k", type=int, help="most frequent items to report on")
    add_feed_args(add_arg)
    add_arg(
        "--threshold",
        type=int,
        default=STREAM_LENGTH,
        help="stop after this many lines",
    )
    add_arg("--state", help="a folder for the job's progress; give it again to resume")
    add_arg(
        "--seed", type=int, help="hash buckets and signs independently, with this seed"
    )

    queries = all_queries()
    query_help = "\n".join(
        f"{name}\n    {q.__doc__.splitlines()[0]}" for name, q in queries.items()
    )
    add_arg = add_command(
        "query", _run_query, "run a ready-made query on a data folder", query_help
    )
    add_arg("name", choices=queries, metavar="name", help="one of the queries below")
    add_arg("data_dir", help="a folder of NAME.parquet tables")
    return parser
