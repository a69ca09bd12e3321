"""Command line: run a report over a warehouse folder, or start the live feed.

    python -m tillstream list
    python -m tillstream report lagging_departments --warehouse /data/pos --show 20
    python -m tillstream report shooting_stars --warehouse /data/pos --out /data/out/stars
    python -m tillstream live --bootstrap-servers broker:9092 --topic pos-takings --root /shared/pos-live
    python -m tillstream drops --folder /landing --root /shared/pos-drops
"""

from __future__ import annotations

import argparse

from tillstream.plans import baskets, ingest, lagging, quality, registers, restatements, shooting_stars
from tillstream.session import build_session

# Batch reports by name; each takes (spark, warehouse folder).
REPORTS = {
    "lagging_departments": lagging.run_lagging_departments,
    "department_hourly_takings": lagging.run_department_hourly_takings,
    "store_lagging_departments": lagging.run_store_lagging_departments,
    "department_recent_hours": lagging.run_department_recent_hours,
    "department_hourly_ranks": lagging.run_department_hourly_ranks,
    "department_rank_history": lagging.run_department_rank_history,
    "department_hour_leaderboard": lagging.run_department_hour_leaderboard,
    "worsening_ranks": lagging.run_worsening_ranks,
    "lagging_departments_history": lagging.run_lagging_departments_history,
    "shooting_stars": shooting_stars.run_shooting_stars,
    "item_hourly_takings": shooting_stars.run_item_hourly_takings,
    "item_hourly_filled": shooting_stars.run_item_hourly_filled,
    "item_trailing_share": shooting_stars.run_item_trailing_share,
    "item_share_change": shooting_stars.run_item_share_change,
    "item_takings_history": shooting_stars.run_item_takings_history,
    "item_history_flatten": shooting_stars.run_item_history_flatten,
    "item_state_gap_fill": shooting_stars.run_item_state_gap_fill,
    "shooting_stars_from_state": shooting_stars.run_shooting_stars_from_state,
    "shooting_stars_history": shooting_stars.run_shooting_stars_history,
    "shooting_stars_spans": shooting_stars.run_shooting_stars_spans,
    "register_status": registers.run_register_status,
    "register_activity": registers.run_register_activity,
    "register_activity_by_day": registers.run_register_activity_by_day,
    "register_idle_gaps": registers.run_register_idle_gaps,
    "register_transitions": registers.run_register_transitions,
    "register_sessions": registers.run_register_sessions,
    "register_idle_summary": registers.run_register_idle_summary,
    "store_idle_gap_percentiles": registers.run_store_idle_gap_percentiles,
    "ingest_feed": ingest.run_ingest_feed,
    "bad_records": ingest.run_bad_records,
    "valid_transactions": ingest.run_valid_transactions,
    "raw_transactions": ingest.run_raw_transactions,
    "typed_transactions": ingest.run_typed_transactions,
    "ingest_drop_files": ingest.run_ingest_drop_files,
    "drop_file_reconciliation": ingest.run_drop_file_reconciliation,
    "ingest_reconciliation": ingest.run_ingest_reconciliation,
    "bad_record_summary": ingest.run_bad_record_summary,
    "late_feed_messages": ingest.run_late_feed_messages,
    "distinct_items_per_department_hour": quality.run_distinct_items_per_department_hour,
    "repeated_transaction_ids": quality.run_repeated_transaction_ids,
    "store_peak_registers": registers.run_store_peak_registers,
    "items_bought_together": baskets.run_items_bought_together,
    "lagging_report_restatements": restatements.run_lagging_report_restatements,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tillstream", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the batch reports")
    rep = sub.add_parser("report", help="run one batch report")
    rep.add_argument("name", choices=sorted(REPORTS))
    rep.add_argument("--warehouse", required=True, help="folder with pos_history.parquet and the other tables")
    rep.add_argument("--out", help="write the result as Parquet to this new folder")
    rep.add_argument("--show", type=int, default=0, help="print this many rows")
    live = sub.add_parser("live", help="ingest the topic and keep the three live reports")
    live.add_argument("--bootstrap-servers", required=True)
    live.add_argument("--topic", required=True)
    live.add_argument("--root", required=True, help="shared folder for landing, reports and checkpoints")
    live.add_argument("--trigger", default="1 minute")
    drops = sub.add_parser("drops", help="ingest files dropped into a landing folder, each once")
    drops.add_argument("--folder", required=True)
    drops.add_argument("--root", required=True, help="shared folder for the landed tables and checkpoint")
    drops.add_argument("--trigger", default="1 minute")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(REPORTS)))
        return
    spark = build_session()
    if args.command == "report":
        df = REPORTS[args.name](spark, args.warehouse)
        if args.out:
            df.write.parquet(args.out)
        if args.show:
            df.show(args.show, truncate=False)
        if not args.out and not args.show:
            print(df.count())
    elif args.command == "live":
        from tillstream.sources.feed import read_kafka
        from tillstream.streaming.feed_reports import start_feed_reports
        feed = read_kafka(spark, args.bootstrap_servers, args.topic)
        start_feed_reports(spark, feed, args.root, {"processingTime": args.trigger})
        spark.streams.awaitAnyTermination()
    elif args.command == "drops":
        from tillstream.sources.drops import stream_drop_folder
        from tillstream.streaming.ingest import start_file_ingest
        start_file_ingest(stream_drop_folder(spark, args.folder), f"{args.root}/landing",
                          f"{args.root}/checkpoints/files", {"processingTime": args.trigger}).awaitTermination()


if __name__ == "__main__":
    main()
