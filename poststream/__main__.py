"""Command-line runs of the pipeline jobs, for a scheduler or spark-submit.

    python -m poststream clean-and-monitor --topic PATH --out DIR --checkpoint DIR
    python -m poststream archive --broker HOST:PORT --subscribe TOPIC --out DIR --checkpoint DIR
    python -m poststream refresh-serving --archive PATH --served PATH --out DIR --checkpoint DIR
    python -m poststream batch-serving --root DIR --out DIR
    python -m poststream load-archive --archive DIR --served PATH --out DIR
    python -m poststream load-files --files GLOB --served PATH --out DIR

The topic is read from files (``--topic``) or from a broker (``--broker`` and ``--subscribe``,
with further source options as ``--option NAME=VALUE``).

Streaming commands run with ``availableNow`` (process what is new, then stop)
unless ``--every`` gives a processing-time interval such as "1 minute".
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from poststream.session import build_session


def broker_options(args: argparse.Namespace) -> dict[str, str]:
    """Options of the broker source from the command line."""
    return {"kafka.bootstrap.servers": args.broker, "subscribe": args.subscribe,
            **dict(o.split("=", 1) for o in args.option)}


def topic_of(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """The topic as a stream, from files or a broker."""
    from poststream.sources.topic import read_topic_stream
    if args.broker:
        return read_topic_stream(spark, fmt="kafka", options=broker_options(args))
    return read_topic_stream(spark, args.topic)


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and run one job."""
    ap = argparse.ArgumentParser(prog="poststream")
    sub = ap.add_subparsers(dest="command", required=True)
    for name in ("clean-and-monitor", "archive"):
        p = sub.add_parser(name)
        source = p.add_mutually_exclusive_group(required=True)
        source.add_argument("--topic", help="folder or glob of topic record files")
        source.add_argument("--broker", help="bootstrap servers")
        p.add_argument("--subscribe", default="posts-raw", help="the broker's topic")
        p.add_argument("--option", action="append", default=[], metavar="NAME=VALUE", help="option of the broker source")
        p.add_argument("--out", required=True)
        p.add_argument("--checkpoint", required=True)
        p.add_argument("--every")
    p = sub.add_parser("refresh-serving")
    p.add_argument("--archive", required=True, help="folder of archive object files")
    p.add_argument("--served", required=True, help="the served table to start from")
    p.add_argument("--out", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--every")
    p = sub.add_parser("batch-serving")
    p.add_argument("--root", required=True, help="folder holding archive_objects and served_posts")
    p.add_argument("--out", required=True, help="new snapshot folder (must not exist)")
    for name, source in (("load-archive", "archive"), ("load-files", "files")):
        p = sub.add_parser(name)
        p.add_argument(f"--{source}", required=True)
        p.add_argument("--served", required=True, help="the served table to merge into")
        p.add_argument("--out", required=True, help="new snapshot folder (must not exist)")
    args = ap.parse_args(argv)

    spark = build_session()
    from poststream.streaming import jobs
    trigger = {"processingTime": args.every} if getattr(args, "every", None) else None
    if args.command == "clean-and-monitor":
        queries = jobs.stream_clean_and_monitor(topic_of(spark, args), args.out, args.checkpoint,
                                                trigger)
    elif args.command == "archive":
        queries = [jobs.archive_raw_messages(topic_of(spark, args), args.out, args.checkpoint,
                                             trigger)]
    elif args.command == "refresh-serving":
        from poststream.sources.archive import read_archive_stream
        served = spark.read.parquet(args.served)
        queries = [jobs.incremental_serving_refresh(read_archive_stream(spark, args.archive), served, args.out,
                                                    args.checkpoint, trigger)]
    else:
        from poststream.plans import serving
        if args.command == "batch-serving":
            serving.batch_clean_to_serving(spark, args.root, out_path=args.out)
        elif args.command == "load-archive":
            serving.load_raw_archive(spark, args.archive, spark.read.parquet(args.served), args.out)
        else:
            serving.load_post_files(spark, args.files, spark.read.parquet(args.served), args.out)
        queries = []
    for q in queries:
        q.awaitTermination()


if __name__ == "__main__":
    main()
