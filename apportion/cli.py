"""Command line: ``python -m apportion.cli <job> --input DIR --output DIR [--month M]``.

Jobs: ``monthly`` (report and audit extracts of one month), ``year`` (all months,
resumable), ``ingest`` (validated ledger and quarantine, resumable by batch),
``merge`` (current ledger, latest batch wins). Streams over a landing folder of extract
Parquet files, each run processing what has arrived since the last one:
``stream-spend``, ``stream-dedup``, ``stream-ingest``.
"""

from __future__ import annotations

import argparse

from apportion.config import DEFAULT_MONTH, JobConfig
from apportion.plans import ingest, jobs
from apportion.session import build_session
from apportion.sources.tables import read_table
from apportion.streaming import ledger_stream


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="apportion")
    parser.add_argument(
        "job", choices=["monthly", "year", "ingest", "merge", "stream-spend", "stream-dedup", "stream-ingest"]
    )
    parser.add_argument("--input", required=True, help="folder holding the input Parquet tables")
    parser.add_argument("--output", required=True, help="folder for the job's tables")
    parser.add_argument("--month", type=int, default=DEFAULT_MONTH)
    parser.add_argument("--entity", type=int, default=JobConfig.entity_id)
    parser.add_argument("--year", type=int, default=JobConfig.year)
    parser.add_argument("--rules", default=None, help="CSV file of project rules to use instead of the stored table (monthly, year)")
    parser.add_argument("--again", type=int, nargs="*", default=[], help="finished months to compute anew (year)")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    spark = build_session(master=args.master)
    config = JobConfig(entity_id=args.entity, year=args.year)
    if args.job == "monthly":
        rows = jobs.run_monthly_job(spark, args.input, args.output, args.month, config, rules_csv=args.rules).count()
        print(f"month {args.month}: {rows} report rows written under {args.output}")
    elif args.job == "year":
        rows = jobs.year_reports(spark, args.input, args.output, config, rules_csv=args.rules, again=args.again).count()
        print(f"year {args.year}: {rows} report rows under {args.output}")
    elif args.job.startswith("stream-"):
        rows = ledger_stream.extract_stream(spark, args.input, "*.parquet")
        if args.job == "stream-spend":
            queries = [ledger_stream.spend_stream(rows, args.output, config)]
        elif args.job == "stream-dedup":
            queries = [ledger_stream.dedup_stream(rows, args.output)]
        else:
            queries = ledger_stream.ingest_stream(rows, args.output, config)
        for q in queries:
            ledger_stream.run_until_caught_up(q)
        print(f"{args.job}: caught up, tables under {args.output}")
    elif args.job == "ingest":
        ingest.ingest_batches(spark, read_table(spark, args.input, "ledger_entries"), args.output, config)
        print(f"ledger loaded under {args.output}")
    else:
        rows = ingest.merge_batches(spark, read_table(spark, args.input, "ledger_entries"), args.output).count()
        print(f"current ledger: {rows} entries under {args.output}")
    spark.stop()


if __name__ == "__main__":
    main()
