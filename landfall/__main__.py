"""Command line for the landfall jobs.

    python -m landfall load   UPLOADS_DIR MESSAGES_DIR           # CSV uploads -> message table
    python -m landfall land   MESSAGES OUTPUT CHECKPOINT [--every 5] [--max-files N]
    python -m landfall replay MESSAGES POSITIONS OUTPUT CHECKPOINT END_POSITIONS
    python -m landfall archive MESSAGES OUTPUT CHECKPOINT        # text-date topic, strict, bucket-0
    python -m landfall erase  ROOT CUSTOMER...                  # for good, in every file
    python -m landfall compact ROOT NEW_ROOT [--rows-per-file N]
    python -m landfall audit  ROOT [--by-commit-log] [--orphans]

MESSAGES may also be ``kafka:TOPIC@BOOTSTRAP_SERVERS``. Run it with
``spark-submit -m landfall ...`` or under any Spark session configuration.
"""

from __future__ import annotations

import argparse
import logging
import sys
import time

from pyspark.sql import SparkSession


def _table(spec: str):
    from landfall.sources.messages import MessageTable, kafka_table
    if spec.startswith("kafka:"):
        topic, _, servers = spec[len("kafka:"):].partition("@")
        return kafka_table(topic, servers)
    return MessageTable(spec)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="landfall")
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("load", help="load CSV uploads into a message table")
    p.add_argument("uploads")
    p.add_argument("messages")
    p = sub.add_parser("land", help="land a message table into Parquet exactly once")
    p.add_argument("messages")
    p.add_argument("output")
    p.add_argument("checkpoint")
    p.add_argument("--every", type=float, help="commit every N seconds and keep running until drained")
    p.add_argument("--max-files", type=int, help="message files per micro-batch")
    p = sub.add_parser("replay", help="land from saved positions into a new output")
    p.add_argument("messages")
    p.add_argument("positions", help="Parquet table of topic, partition, next_offset")
    p.add_argument("output")
    p.add_argument("checkpoint")
    p.add_argument("end_positions", help="new Parquet table for the positions where this replay ends")
    p = sub.add_parser("archive", help="archive the text-date topic strictly into bucket-0")
    p.add_argument("messages")
    p.add_argument("output")
    p.add_argument("checkpoint")
    p = sub.add_parser("erase", help="remove the rows of given customers from every file of a landing")
    p.add_argument("root")
    p.add_argument("customers", nargs="+")
    p = sub.add_parser("compact", help="merge the committed files of a landing into few large ones under a new root")
    p.add_argument("root")
    p.add_argument("new_root")
    p.add_argument("--rows-per-file", type=int, default=1_000_000)
    p = sub.add_parser("audit", help="count rows per finished file of a landing root")
    p.add_argument("root")
    p.add_argument("--by-commit-log", action="store_true")
    p.add_argument("--orphans", action="store_true")
    args = parser.parse_args(argv)

    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    spark = SparkSession.builder.appName(f"landfall-{args.command}").getOrCreate()
    from landfall.streaming import landing as L

    if args.command == "load":
        from landfall.plans.upload_jobs import load_csv_to_messages_at
        print(f"published {load_csv_to_messages_at(spark, args.uploads, _table(args.messages))} messages")
    elif args.command in ("land", "replay", "archive"):
        table = _table(args.messages)
        if args.command == "archive":
            from landfall.schemas import RETAIL_WIRE_TEXT_DATE
            landing = L.Landing(args.output, args.checkpoint, schema=RETAIL_WIRE_TEXT_DATE,
                                clean=False, strict=True, directory="bucket-0")
        else:
            landing = L.Landing(args.output, args.checkpoint)
        trigger = {"processingTime": f"{args.every} seconds"} if getattr(args, "every", None) else None
        if args.command == "replay":
            run = L.replay(spark, table, spark.read.parquet(args.positions), landing, int(time.time()), args.end_positions)
        else:
            run = L.run_landing(spark, table.read_stream(spark, max_files_per_trigger=getattr(args, "max_files", None)), landing, trigger=trigger)
        print(f"{run.messages} messages, {run.malformed} malformed dropped, {run.written} rows written "
              f"in {len(run.batches)} micro-batches")
    elif args.command in ("erase", "compact"):
        from landfall.operators import audit, upkeep
        if args.command == "erase":
            report = upkeep.erase_rows(spark, args.root, "customerId", args.customers)
        else:
            report = upkeep.compact_landing(spark, args.root, audit.logged_files(spark, args.root), args.new_root, args.rows_per_file)
        for r in report.toLocalIterator():
            print(", ".join(f"{k}={v}" for k, v in r.asDict().items()))
    elif args.command == "audit":
        from landfall.operators import audit
        if args.orphans:
            df = audit.orphan_files(spark, args.root, audit.logged_files(spark, args.root))
        elif args.by_commit_log:
            df = audit.committed_rows_per_file(args.root, audit.logged_files(spark, args.root))
        else:
            df = audit.audit_landing(spark, args.root)
        rows = df.collect()
        if not rows:
            print(f"no finished files under {args.root}")
        for r in rows:
            print(", ".join(f"{k}={v}" for k, v in r.asDict().items()))
    return 0


if __name__ == "__main__":
    sys.exit(main())
