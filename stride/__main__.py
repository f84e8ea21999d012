"""Command-line entry: run the scheme's main jobs over a folder of tables.

    python -m stride report  FOLDER OUT [--single-file]
    python -m stride audit   FOLDER OUT
    python -m stride layout  FOLDER OUT
    python -m stride ingest  BATCH ACTIVITIES QUARANTINE
    python -m stride history FOLDER ACTIVITIES --rows N --seed S --as-of 2026-12-31T12:00:00
    python -m stride notify  FOLDER OUT [--kafka SERVERS] [--once]

The session comes from ``spark-submit`` settings (or a local one when run
directly); ``--shuffle-partitions`` sets the shuffle parallelism.
"""

from __future__ import annotations

import argparse
from datetime import datetime

from stride.plans import activities, benefits, commute, ingest, synthetic
from stride.session import build_session
from stride.sources.changes import read_change_stream
from stride.sources.tables import read_table
from stride.streaming import jobs


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="stride", description="Sport-benefits scheme jobs on Spark.")
    parser.add_argument("--shuffle-partitions", type=int, default=None)
    sub = parser.add_subparsers(dest="job", required=True)
    report = sub.add_parser("report", help="export the benefits report as CSV")
    report.add_argument("folder")
    report.add_argument("out")
    report.add_argument("--single-file", action="store_true")
    audit = sub.add_parser("audit", help="audit commutes: anomalies, unresolved lookups, summary")
    audit.add_argument("folder")
    audit.add_argument("out")
    layout = sub.add_parser("layout", help="rewrite the activity table partitioned by start month")
    layout.add_argument("folder")
    layout.add_argument("out")
    load = sub.add_parser("ingest", help="validate a batch, quarantine bad rows, append the rest")
    load.add_argument("batch")
    load.add_argument("activities")
    load.add_argument("quarantine")
    history = sub.add_parser("history", help="generate and append a seeded activity history")
    history.add_argument("folder")
    history.add_argument("activities")
    history.add_argument("--rows", type=int, required=True)
    history.add_argument("--seed", type=int, required=True)
    history.add_argument("--as-of", required=True, type=datetime.fromisoformat)
    notify = sub.add_parser("notify", help="turn change records into outbox messages")
    notify.add_argument("folder", help="folder with employees (and change_messages when replaying files)")
    notify.add_argument("out", help="folder for the outbox, dead letters and checkpoints")
    notify.add_argument("--kafka", help="bootstrap servers; replay the folder's change records when absent")
    notify.add_argument("--once", action="store_true", help="process what is available, then stop")
    return parser


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and run one job."""
    args = _parser().parse_args(argv)
    spark = build_session("stride-" + args.job, shuffle_partitions=args.shuffle_partitions)
    if args.job == "report":
        benefits.export_benefits_report(spark, args.folder, args.out, single_file=args.single_file)
    elif args.job == "audit":
        commute.run_commute_audit(spark, args.folder, args.out).show(truncate=False)
    elif args.job == "layout":
        activities.write_activities_by_month(spark, args.folder, args.out)
    elif args.job == "ingest":
        ingest.ingest_batch(spark, spark.read.parquet(args.batch), args.activities, args.quarantine)
    elif args.job == "history":
        synthetic.load_activity_history(spark, read_table(spark, args.folder, "sport_declarations"),
                                        read_table(spark, args.folder, "employees"), args.activities,
                                        args.rows, args.as_of, args.seed)
    elif args.job == "notify":
        if args.kafka:
            raw = read_change_stream(spark, "kafka", {"kafka.bootstrap.servers": args.kafka})
        else:
            path = f"{args.folder.rstrip('/')}/{{change_messages.parquet}}"
            raw = read_change_stream(spark, "files", {"path": path})
        queries = jobs.start_notifications(raw, read_table(spark, args.folder, "employees"), f"{args.out}/outbox",
                                           f"{args.out}/dead_letters", f"{args.out}/checkpoints",
                                           available_now=args.once)
        for query in queries:
            query.awaitTermination()


if __name__ == "__main__":
    main()
