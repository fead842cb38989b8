"""Command-line runner for the streaming and batch jobs.

    python -m tallyflow.cli sliding-changes --bus broker:9092 --topics tags --out OUT --checkpoint CK
    python -m tallyflow.cli sliding-changes --log /data/bus-log --out OUT --checkpoint CK --until-done
    python -m tallyflow.cli load-accounts --lines /data/accounts/*.csv --out OUT

A job reads either a Kafka-compatible bus (``--bus``), a stored bus log replayed as a
stream (``--log``) or, for line jobs, a landing folder (``--landing``).  Without
``--until-done`` it runs continuously at ``--every`` seconds; with it, it processes what
is available and stops.  Restarting with the same ``--checkpoint`` resumes.
"""

from __future__ import annotations

import argparse
import sys
import time

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tallyflow.sources.bus import read_bus_stream, replay_bus_log
from tallyflow.sources.files import read_text_dir_stream
from tallyflow.streaming import jobs
from tallyflow.streaming.archive import archive_job
from tallyflow.streaming.user_activity import user_activity_job

STREAM_JOBS = {
    "sliding-changes": (jobs.sliding_change_log_job, {"topics": ("tags",), "delimiter": ","}),
    "sliding-windows": (jobs.sliding_word_count_job, {"topics": ("tags",), "delimiter": ","}),
    "live-count-table": (jobs.live_count_table_job, {"topics": ("tags",), "delimiter": ","}),
    "batch-word-count": (jobs.batch_word_count_job, {"topics": ("tags",), "delimiter": ","}),
    "top-words-table": (jobs.top_words_table_job, {"topics": ("chat",), "delimiter": " "}),
    "sql-word-count": (jobs.sql_word_count_job, {"topics": ("chat",), "delimiter": " "}),
    "record-count-series": (jobs.record_count_series_job, {"topics": ("persons",)}),
    "fan-out": (jobs.fan_out_job, {"topics": ("tags",), "delimiter": ","}),
}


def _records(spark: SparkSession, args):
    if args.bus:
        return read_bus_stream(spark, args.bus, args.topics or ",".join(STREAM_JOBS.get(args.job, (None, {"topics": ("tags",)}))[1]["topics"]))
    return replay_bus_log(spark, args.log, max_files_per_trigger=args.max_files)


def _trigger(args) -> dict:
    return {"availableNow": True} if args.until_done else {"processingTime": f"{args.every} seconds"}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tallyflow")
    sub = parser.add_subparsers(dest="job", required=True)
    for name in [*STREAM_JOBS, "line-word-count", "capture-bus", "archive", "user-activity"]:
        p = sub.add_parser(name)
        src = p.add_mutually_exclusive_group(required=True)
        src.add_argument("--bus", help="bootstrap servers of a Kafka-compatible bus")
        src.add_argument("--log", help="folder of a stored bus log (Parquet, bus schema)")
        src.add_argument("--landing", help="landing folder of text files (line-word-count)")
        p.add_argument("--topics", help="comma-separated topics (default: the job's own)")
        p.add_argument("--out", required=True)
        p.add_argument("--checkpoint", required=True)
        p.add_argument("--lateness", default="15 minutes")
        p.add_argument("--every", type=int, default=2, help="trigger interval in seconds")
        p.add_argument("--until-done", action="store_true")
        p.add_argument("--max-files", type=int, default=None)
        p.add_argument("--state-partitions", type=int, default=None)
    acc = sub.add_parser("load-accounts")
    acc.add_argument("--lines", required=True, help="files of id,name,age lines")
    acc.add_argument("--out", required=True)
    acc.add_argument("--mode", choices=["reject", "fail"], default="reject")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"tallyflow-{args.job}").getOrCreate()
    if args.job == "load-accounts":
        from tallyflow.operators.ranking import with_global_position
        from tallyflow.plans.deliveries import load_accounts
        from tallyflow.sinks.cells import CellStore
        from tallyflow.sinks.tables import BatchTable

        # lines count by file name, then position; a load starts above all earlier ones
        load_id = time.time_ns() // 1_000_000
        read = spark.read.text(args.lines).select(
            F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("row"), F.col("value").alias("line"))
        numbered = with_global_position(read, [F.col("file"), F.col("block"), F.col("row")])
        lines = numbered.select((F.lit(load_id * 1_000_000) + F.col("pos")).alias("load_seq"), "line")
        load_accounts(lines, CellStore(f"{args.out}/store"), BatchTable(f"{args.out}/rejects"), load_id, args.mode)
        return 0

    common = {"lateness": args.lateness, "trigger": _trigger(args), "state_partitions": args.state_partitions}
    if args.job == "line-word-count":
        lines = read_text_dir_stream(spark, args.landing, args.max_files, recursive=True)
        query = jobs.line_word_count_job(lines, args.out, args.checkpoint, **common)
    elif args.job == "capture-bus":
        query = jobs.bus_capture_job(_records(spark, args), args.out, args.checkpoint, tuple((args.topics or "tags").split(",")), **common)
    elif args.job == "archive":
        query = archive_job(_records(spark, args), args.out, args.checkpoint, _trigger(args))
    elif args.job == "user-activity":
        args.topics = args.topics or "payloads"
        query = user_activity_job(_records(spark, args), f"{args.out}/store", f"{args.out}/rejects", args.checkpoint, args.topics, _trigger(args))
    else:
        fn, defaults = STREAM_JOBS[args.job]
        kwargs = dict(defaults)
        if args.topics:
            kwargs["topics"] = tuple(args.topics.split(","))
        query = fn(_records(spark, args), args.out, args.checkpoint, **kwargs, **common)
    query.awaitTermination()
    return 0 if query.exception() is None else 1


if __name__ == "__main__":
    sys.exit(main())
