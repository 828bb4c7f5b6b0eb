"""Command line: run a batch job over stored tables, or a long-running streaming job.

    python -m shopflow list
    python -m shopflow run JOB --tables DIR --out DIR
    python -m shopflow stream ingest      --source LINES_DIR  --out DIR --checkpoint DIR
    python -m shopflow stream counts      --source TOPICS_DIR --out DIR --checkpoint DIR
    python -m shopflow stream changelog   --source TOPICS_DIR --out DIR --checkpoint DIR
    python -m shopflow stream leaderboard --source TOPICS_DIR --out DIR --checkpoint DIR
    python -m shopflow late-events --source TOPICS_DIR --board LEADERBOARD_DIR --out DIR
    python -m shopflow ingest-csv --source CSV_DIR --out DIR [--checkpoint DIR]

TOPICS_DIR is a stored message log, such as the ``messages`` folder that the
ingest job writes under its ``--out``.

Streaming jobs run until stopped, one micro-batch every ``--every`` seconds,
or with ``--once`` over what is available and then stop.  ``--batch-limit``
bounds a micro-batch, so that a first run does not take all history at once.  With
``--kafka SERVERS`` the counting and leaderboard jobs read the ``views`` and
``purchases`` topics from Kafka instead of ``--source`` (the counter from the
earliest record, the leaderboard from the latest), and every job also
publishes its output to its Kafka topics; this needs the Kafka connector.
The changelog reads stored logs only: it needs one order over all messages,
and Kafka's offsets order a partition.
"""

from __future__ import annotations

import argparse
import sys

from shopflow.session import build_session


def _stream(args, spark):
    from shopflow.sources.topics import KafkaTopics
    from shopflow.streaming import counts, ingest, leaderboard, topics
    kafka = KafkaTopics(args.kafka) if args.kafka else None
    trigger = dict(available_now=args.once, processing_time=f"{args.every} seconds")

    def source(start, all_topics):
        if kafka is not None:
            return kafka.read_stream(spark, topics.EVENT_TOPICS, start, args.batch_limit)
        return topics.topic_stream(spark, args.source, topics=None if all_topics else topics.EVENT_TOPICS,
                                   max_files_per_trigger=args.batch_limit)

    if args.job == "ingest":
        lines = ingest.event_line_stream(spark, args.source, args.batch_limit)
        queries = [ingest.ingest_stream_job(lines, args.out, args.checkpoint, publish=kafka, **trigger)]
    elif args.job == "counts":
        queries = [counts.running_counts_job(source("earliest", False), args.out, args.checkpoint,
                                             publish=kafka, **trigger)]
    elif args.job == "changelog":
        queries = [counts.count_changelog_job(source("earliest", False), args.out, args.checkpoint,
                                              **trigger)]
    else:
        stream = source("latest", True)
        queries = [leaderboard.leaderboard_job(stream, args.out, args.checkpoint, publish=kafka,
                                               **trigger),
                   leaderboard.quarantine_job(stream, f"{args.out}/quarantine",
                                              f"{args.checkpoint}-quarantine", **trigger)]
    for query in queries:
        query.awaitTermination()


def _ingest_csv(args, spark):
    from shopflow.plans.event_files import ingest_csv_files
    from shopflow.sources.topics import FileTopics, KafkaTopics
    from shopflow.streaming.ingest import csv_ingest_stream_job
    kafka = KafkaTopics(args.kafka) if args.kafka else None
    if args.checkpoint is None:
        ingest_csv_files(spark, args.source, FileTopics(f"{args.out}/topics"), f"{args.out}/quarantine")
        return
    query = csv_ingest_stream_job(spark, args.source, args.out, args.checkpoint,
                                  available_now=args.once, processing_time=f"{args.every} seconds",
                                  publish=kafka, max_files_per_trigger=args.batch_limit)
    query.awaitTermination()


def _late_events(args, spark):
    from shopflow.schemas import MESSAGE_SCHEMA
    from shopflow.streaming.leaderboard import late_events
    messages = spark.read.schema(MESSAGE_SCHEMA).parquet(args.source)
    late_events(messages, args.board).write.mode("errorifexists").parquet(args.out)


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="shopflow")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the batch jobs")
    run = sub.add_parser("run", help="run a batch job and write its result as Parquet")
    run.add_argument("job", help="a name from 'list'")
    run.add_argument("--tables", required=True, help="folder holding the stored tables")
    run.add_argument("--out", required=True, help="new folder for the result")
    run.add_argument("--master", default=None, help="Spark master (default local[*])")
    stream = sub.add_parser("stream", help="run a streaming job")
    stream.add_argument("job", choices=["ingest", "counts", "changelog", "leaderboard"])
    stream.add_argument("--source", required=True,
                        help="event lines (ingest) or message log (the other jobs)")
    stream.add_argument("--out", required=True, help="output folder")
    stream.add_argument("--checkpoint", required=True, help="checkpoint folder on shared storage")
    stream.add_argument("--once", action="store_true", help="process what has arrived, then stop")
    stream.add_argument("--every", type=int, default=10, help="seconds between micro-batches")
    stream.add_argument("--kafka", default=None, help="Kafka bootstrap servers")
    csv = sub.add_parser("ingest-csv", help="ingest raw CSV event files (streaming with --checkpoint)")
    csv.add_argument("--source", required=True)
    csv.add_argument("--out", required=True)
    csv.add_argument("--checkpoint", default=None)
    csv.add_argument("--once", action="store_true")
    csv.add_argument("--every", type=int, default=10)
    csv.add_argument("--kafka", default=None, help="Kafka bootstrap servers")
    csv.add_argument("--master", default=None)
    stream.add_argument("--master", default=None, help="Spark master (default local[*])")
    for job in (stream, csv):
        job.add_argument("--batch-limit", type=int, default=None,
                         help="most files, or Kafka records, that one micro-batch takes")
    late = sub.add_parser("late-events", help="count the events that came too late for the leaderboard")
    late.add_argument("--source", required=True, help="message log that the leaderboard job reads")
    late.add_argument("--board", required=True, help="output folder of the leaderboard job")
    late.add_argument("--out", required=True, help="new folder for the result")
    late.add_argument("--master", default=None, help="Spark master (default local[*])")
    args = parser.parse_args(argv)

    if args.command == "stream" and args.job == "changelog" and args.kafka:
        parser.error("the changelog reads a stored log, not Kafka")
    from shopflow.plans.catalog import jobs
    if args.command == "list":
        print("\n".join(jobs()))
        return 0
    spark = build_session(args.master) if args.master else build_session()
    if args.command == "run":
        registry = jobs()
        if args.job not in registry:
            parser.error(f"unknown job {args.job}; see 'list'")
        registry[args.job](spark, args.tables).write.mode("errorifexists").parquet(args.out)
        return 0
    if args.command == "late-events":
        _late_events(args, spark)
        return 0
    if args.command == "ingest-csv":
        _ingest_csv(args, spark)
        return 0
    _stream(args, spark)
    return 0


if __name__ == "__main__":
    sys.exit(main())
