"""Run the end-to-end jobs from the command line. Each stores its results and prints a report."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from pointsieve.jobs.clustering import density_cluster_job, kcenter_outlier_job
from pointsieve.jobs.outliers import grid_outlier_job, outlier_job, outlier_list_job
from pointsieve.jobs.timing import logger
from pointsieve.operators.lines import ON_BAD_CHOICES
from pointsieve.parameters import FrequentItemParams
from pointsieve.session import build_session
from pointsieve.sources.catalog import register_results
from pointsieve.sources.results import read_result
from pointsieve.sources.tables import SCHEMAS
from pointsieve.sources.text import read_item_stream, read_points
from pointsieve.streaming.frequency import (
    RATE_CHOICES,
    frequent_items_from_socket,
    frequent_items_job,
)
from pointsieve.streaming.logs import tail_item_logs
from pointsieve.streaming.reorder import reorder_by_time
from pointsieve.streaming.runner import ON_LATE_CHOICES, StreamOptions


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the selected job, and print its report."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logger.setLevel(logging.INFO)
    spark = build_session(f"pointsieve {args.job}")
    try:
        report = args.run(spark, args)
        if args.database:
            register_results(spark, args.output, args.database)
    except (ValueError, FileNotFoundError) as error:
        parser.error(str(error))
    # Report size is bounded by the job parameters, so it is safe to print every row.
    report.show(report.count(), truncate=False)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="pointsieve", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True)

    def add_job(name: str, summary: str, **defaults) -> argparse.ArgumentParser:
        job = subparsers.add_parser(name, help=summary, description=summary)
        job.add_argument("--output", required=True, help="folder for the results")
        job.add_argument(
            "--on-bad", choices=ON_BAD_CHOICES, default="fail", help="bad lines"
        )
        job.add_argument(
            "--database", help="database in which the results become tables"
        )
        job.set_defaults(**defaults)
        return job

    def add_log_job(
        name: str, summary: str, handler: Callable
    ) -> argparse.ArgumentParser:
        job = subparsers.add_parser(name, help=summary, description=summary)
        job.add_argument(
            "--state", required=True, help="folder for the log; reuse it to resume"
        )
        job.set_defaults(run=handler, database=None)
        return add_trigger_args(job)

    def add_trigger_args(job: argparse.ArgumentParser) -> argparse.ArgumentParser:
        job.add_argument("--interval", help="keep looking for more, as in '5 seconds'")
        job.add_argument(
            "--timeout", type=float, help="seconds after which to stop and report"
        )
        return job

    def add_late_data_args(job: argparse.ArgumentParser) -> None:
        job.add_argument(
            "--on-late", choices=ON_LATE_CHOICES, default="fail", help="later rows"
        )
        job.add_argument(
            "--drain", action="store_true", help="the source has ended for good"
        )
        job.add_argument(
            "--idle", type=float, help="seconds of silence that end all waiting"
        )

    for job in (
        add_job(
            "outliers", "exact and grid outliers", run=_run_outliers, method=outlier_job
        ),
        add_job(
            "grid-outliers",
            "grid outliers alone",
            run=_run_outliers,
            method=grid_outlier_job,
        ),
        add_job(
            "outlier-list",
            "every exact outlier, with its file and line",
            run=_run_outlier_list,
        ),
    ):
        job.add_argument("path", help="file, folder or glob of x,y lines")
        job.add_argument("-d", type=float, required=True, help="neighbour distance")
        job.add_argument(
            "-m", type=int, required=True, help="neighbours that an inlier has"
        )
        job.add_argument("--top", type=int, default=10, help="rows in each list")
        job.add_argument(
            "--partitions", type=int, default=1, help="least number of partitions"
        )

    job = add_job("kcenter", "grid outliers at the k-center radius", run=_run_kcenter)
    job.add_argument("path", help="file, folder or glob of x,y lines")
    job.add_argument(
        "-m", type=int, required=True, help="neighbours that an inlier has"
    )
    job.add_argument("-k", type=int, required=True, help="number of centres")
    job.add_argument("--shards", type=int, default=4, help="shards of the coreset")

    job = add_job(
        "density-clusters",
        "clusters of any shape, and noise",
        run=_run_density_clusters,
    )
    job.add_argument("path", help="file, folder or glob of x,y lines")
    job.add_argument("-d", type=float, required=True, help="neighbour distance")
    job.add_argument(
        "-m", type=int, required=True, help="neighbours that a core point has"
    )

    job = add_log_job(
        "follow-logs", "store the lines of growing files", _run_follow_logs
    )
    job.add_argument("path", help="folder of text files that are being appended to")

    job = add_log_job(
        "reorder", "store items in the order in which they were sent", _run_reorder
    )
    job.add_argument(
        "path", help="folder of Parquet files with seq, batch_id, sent_at and item"
    )
    job.add_argument(
        "--lag", type=float, required=True, help="seconds that a row may trail"
    )
    job.add_argument(
        "--batch-lag", type=int, default=0, help="batches that a row may trail"
    )
    job.add_argument(
        "--outbox", help="folder that gets the log for 'frequent-items --log'"
    )
    add_late_data_args(job)

    job = add_job(
        "frequent-items",
        "frequent items of a stream of integers",
        run=_run_frequent_items,
    )
    source_group = job.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--path", help="folder of text files, read from the oldest"
    )
    source_group.add_argument(
        "--follow", help="folder of text files that are being appended to"
    )
    source_group.add_argument("--log", help="folder of Parquet files with seq and item")
    source_group.add_argument(
        "--socket", metavar="HOST:PORT", help="TCP server that sends lines"
    )
    job.add_argument("-n", type=int, required=True, help="items to read")
    job.add_argument(
        "--phi", type=float, required=True, help="share of a frequent item"
    )
    job.add_argument(
        "--eps", type=float, required=True, help="error bound of sticky sampling"
    )
    job.add_argument(
        "--delta", type=float, required=True, help="its failure probability"
    )
    job.add_argument(
        "--rate", choices=RATE_CHOICES, default="global", help="its admission rate"
    )
    job.add_argument("--seed", type=int, default=0, help="seed of the random draws")
    job.add_argument(
        "--snapshot-every", type=int, help="items between reports while it runs"
    )
    job.add_argument(
        "--lag", type=int, default=0, help="how far a seq of the log may trail"
    )
    add_late_data_args(add_trigger_args(job))
    return parser


def _stream_options(o: argparse.Namespace, lag: int) -> StreamOptions:
    return StreamOptions(o.interval, o.timeout, o.on_late, lag, o.drain, o.idle)


def _run_outliers(spark: SparkSession, o: argparse.Namespace) -> DataFrame:
    report = o.method(spark, o.path, o.d, o.m, o.top, o.partitions, o.output, o.on_bad)
    return report.orderBy(
        *(name for name in ("kind", "rank") if name in report.columns)
    )


def _run_outlier_list(spark: SparkSession, o: argparse.Namespace) -> DataFrame:
    outliers = outlier_list_job(
        spark, o.path, o.d, o.m, o.partitions, o.output, o.on_bad
    )
    read_result(spark, o.output, "totals").show()
    return outliers.filter(f"rank <= {o.top}").orderBy("rank")


def _run_kcenter(spark: SparkSession, o: argparse.Namespace) -> DataFrame:
    return kcenter_outlier_job(spark, o.path, o.m, o.k, o.shards, o.output, o.on_bad)


def _run_density_clusters(spark: SparkSession, o: argparse.Namespace) -> DataFrame:
    points = read_points(spark, o.path, o.on_bad)
    return density_cluster_job(points, o.d, o.m, o.output).selectExpr(
        "count_if(point_id = cluster_id) AS n_clusters",
        *(
            f"count_if(role = '{role}') AS n_{role}"
            for role in ("core", "border", "noise")
        ),
    )


def _run_follow_logs(spark: SparkSession, o: argparse.Namespace) -> DataFrame:
    lines = tail_item_logs(spark, o.path, o.state, StreamOptions(o.interval, o.timeout))
    return lines.selectExpr(
        "count_if(line_no = 1) AS n_files",
        "count(*) AS n_lines",
        "count(item) AS n_items",
    )


def _run_reorder(spark: SparkSession, o: argparse.Namespace) -> DataFrame:
    stream = spark.readStream.schema(SCHEMAS["item_arrivals"]).parquet(o.path)
    options = _stream_options(o, o.batch_lag)
    reordered = reorder_by_time(
        stream, o.state, timedelta(seconds=o.lag), options, o.outbox
    )
    return reordered.groupBy("status").count().orderBy("status")


def _run_frequent_items(spark: SparkSession, o: argparse.Namespace) -> DataFrame:
    job_args = (
        o.output,
        o.n,
        FrequentItemParams(o.phi, o.eps, o.delta),
        o.seed,
        o.rate,
    )
    if o.socket:
        host, _, port = o.socket.rpartition(":")
        stream_args = o.timeout, o.snapshot_every
        report = frequent_items_from_socket(
            spark, host, int(port), *job_args, o.on_bad, *stream_args
        )
    else:
        stream = _read_item_files(spark, o)
        options = _stream_options(o, o.lag)
        report = frequent_items_job(stream, *job_args, options, o.snapshot_every)
    read_result(spark, o.output, "summary").orderBy("method").show()
    return report.orderBy("method", "rank")


def _read_item_files(spark: SparkSession, o: argparse.Namespace) -> DataFrame:
    if o.log:
        return spark.readStream.schema("seq long, item long").parquet(o.log)
    source, path = ("growing", o.follow) if o.follow else ("text", o.path)
    return read_item_stream(spark, source, o.on_bad, path=path)
