"""Run one job from the command line (also under ``spark-submit``).

    python -m murmuration snapshot_feeds --tables /data/posts --topics /data/topics
    python -m murmuration batch_language_ranking --tables /data/posts --out /data/reports/ranking
    python -m murmuration --list

The result is written as Parquet to ``--out`` when given, otherwise its first rows are
printed. Jobs that keep state (streams, feeds) take ``--work-dir`` to resume a previous run.
"""

from __future__ import annotations

import argparse
import inspect
import os
import sys

from pyspark.sql import SparkSession

from murmuration.plans.registry import jobs
from murmuration.streaming.jobs import StreamSource


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="murmuration", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?", help="job name; --list shows them all")
    parser.add_argument("--tables", help="folder holding <table>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--work-dir", help="state and output folder of a resumable job")
    parser.add_argument("--topics", help="topic folder root for publishing jobs")
    parser.add_argument("--logs", help="folder of timing logs to read instead of the stored lines")
    parser.add_argument("--topic", help="topic a stream reads instead of the stored one: its folder, or its name in Kafka")
    parser.add_argument("--topic-format", default="parquet", help="format of that topic, such as kafka")
    parser.add_argument("--topic-option", action="append", default=[], metavar="KEY=VALUE", help="reader option of that topic; repeatable")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        for name in sorted(registry):
            doc = (inspect.getdoc(registry[name]) or "").splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return 0
    if args.job not in registry or not args.tables:
        parser.error("give a known job name and --tables")
    fn = registry[args.job]
    kwargs = {}
    params = inspect.signature(fn).parameters
    if args.work_dir:
        for key in ("work_dir", "out_dir", "model_dir"):
            if key in params:
                kwargs[key] = args.work_dir
        if "cursor_dir" in params:
            kwargs["cursor_dir"] = os.path.join(args.work_dir, "cursor")
    if args.topics and "topic_root" in params:
        kwargs["topic_root"] = args.topics
    if args.logs:
        kwargs["logs"] = args.logs
    if args.topic:
        if "topic" not in params:
            parser.error(f"{args.job} reads no topic")
        options = dict(option.split("=", 1) for option in args.topic_option)
        if args.topic_format == "kafka":
            options = {"subscribe": args.topic, "startingOffsets": "earliest"} | options
        kwargs["topic"] = StreamSource(args.topic, args.topic_format, options)
        if "publish_options" in params:
            kwargs["publish_options"] = {k: v for k, v in options.items() if k.startswith("kafka.")}
    spark = SparkSession.builder.appName(f"murmuration-{args.job}").getOrCreate()
    result = fn(spark, args.tables, **kwargs)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
