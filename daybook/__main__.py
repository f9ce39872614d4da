"""Command line: one scheduled run of a report job.

    spark-submit -m daybook run --source s3a://bars --target s3a://reports \\
        --first-date 2024-01-02 --as-of 2025-12-31 --trg-key data_daily_report_1_ \\
        --format parquet --meta-key meta/report_1/ledger.csv

Without ``--run-ts`` the run time is the current local time; without
``--as-of`` the run date is today.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json
import sys

from daybook.plans.config import ReportJob
from daybook.plans.incremental import run_report
from daybook.session import build_session


def parse_args(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="daybook", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="plan, read, report, publish and record one run")
    run.add_argument("--source", required=True, help="root URI of the bar objects")
    run.add_argument("--target", required=True, help="root URI of reports and the ledger")
    run.add_argument("--name", default="daily_report")
    run.add_argument("--first-date", required=True, type=dt.date.fromisoformat)
    run.add_argument("--as-of", type=dt.date.fromisoformat, default=None)
    run.add_argument("--run-ts", type=dt.datetime.fromisoformat, default=None)
    run.add_argument("--trg-key", default="report_")
    run.add_argument("--key-date-format", default="%Y%m%d_%H%M%S")
    run.add_argument("--format", default="parquet")
    run.add_argument("--meta-key", default="meta/ledger.csv")
    run.add_argument("--lookback-days", type=int, default=1)
    run.add_argument("--target-names", type=json.loads, default={}, help="JSON object of output names by role")
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    now = dt.datetime.now().replace(microsecond=0)
    job = ReportJob(
        name=args.name,
        first_date=args.first_date,
        target_names=args.target_names,
        trg_key=args.trg_key,
        trg_key_date_format=args.key_date_format,
        trg_format=args.format,
        meta_key=args.meta_key,
    )
    spark = build_session(f"daybook-{args.name}")
    result = run_report(
        spark, job, args.source, args.target, args.as_of or now.date(), args.run_ts or now, args.lookback_days
    )
    print(json.dumps({
        "job": job.name,
        "pending": [d.isoformat() for d in result.plan.pending],
        "output_key": result.output_key,
        "recorded": result.recorded,
    }))
    return 0


if __name__ == "__main__":
    sys.exit(main())
