"""Command line: run the batch or streaming load, the masking job or a report.

    python -m finlake load --root LANDING --out WAREHOUSE [--mode append] [--check]
    python -m finlake stream --root LANDING --out WAREHOUSE [--drain] [--check]
    python -m finlake mask --root TABLES --dataset players --out EXPORTS
    python -m finlake report daily_deposits --root TABLES [--start 2024-01-01 --end 2024-01-31]
        [--out PATH --format parquet] [--show 20]

Spark settings come from the environment (``spark-submit`` or ``--master``).
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from finlake.operators.quality import check_fact_tables
from finlake.plans import analytics, batch, deposits, loans, masking, players, quality, servicing
from finlake.schemas import FACT_INSTALLMENTS, FACT_ORIGINATIONS, FACT_PAYMENTS, ORIGINATION_RECORD, PAYMENT_RECORD
from finlake.session import build_session
from finlake.sources.tables import read_path
from finlake.streaming import loads as streams

# Reports over the folder of landed tables; their date parameters are optional.
REPORTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "origination_totals": loans.origination_totals,
    "installments_flatten": loans.installments_flatten,
    "conflicting_originations": loans.conflicting_originations,
    "childless_originations": loans.childless_originations,
    "orphan_payments": loans.orphan_payments,
    "duplicate_report": quality.duplicate_report,
    "missing_installments": quality.missing_installments,
    "reconcile_totals": quality.reconcile_totals,
    "late_arrivals": quality.late_arrivals,
    "transactions_upsert": deposits.transactions_upsert,
    "daily_deposits": deposits.daily_deposits,
    "rolling_deposits": deposits.rolling_deposits,
    "month_to_date_deposits": deposits.month_to_date_deposits,
    "daily_deposits_filled": deposits.daily_deposits_filled,
    "new_depositors_daily": deposits.new_depositors_daily,
    "net_cash_flow_daily": deposits.net_cash_flow_daily,
    "top_depositors_monthly": deposits.top_depositors_monthly,
    "deposit_retention_cohorts": deposits.deposit_retention_cohorts,
    "deposit_limit_breaches": deposits.deposit_limit_breaches,
    "daily_deposit_restatements": deposits.daily_deposit_restatements,
    "deposit_anomalies": deposits.deposit_anomalies,
    "player_money_summary": deposits.player_money_summary,
    "player_balance_daily": deposits.player_balance_daily,
    "installment_payment_status": servicing.installment_payment_status,
    "loan_outstanding_balance": servicing.loan_outstanding_balance,
    "delinquency_buckets": servicing.delinquency_buckets,
    "client_exposure": servicing.client_exposure,
    "payment_allocation": servicing.payment_allocation,
    "payments_by_installment_history": servicing.payments_by_installment_history,
    "delinquency_roll_rates": servicing.delinquency_roll_rates,
    "monthly_collections": servicing.monthly_collections,
    "loan_vintage_delinquency": servicing.loan_vintage_delinquency,
    "catalog_validation": masking.catalog_validation,
    "untagged_pii_scan": masking.untagged_pii_scan,
    "players_history": players.players_history,
    "duplicate_player_clusters": analytics.duplicate_player_clusters,
    "deposit_forecast": analytics.deposit_forecast,
}


def parse_args(argv: Sequence[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="python -m finlake", description=__doc__.splitlines()[0])
    parser.add_argument("--master", help="Spark master, when not launched by spark-submit")
    sub = parser.add_subparsers(dest="command", required=True)

    load = sub.add_parser("load", help="load landed loan and payment records into fact tables")
    load.add_argument("--root", required=True, help="folder holding originations and loan_payments")
    load.add_argument("--out", required=True, help="warehouse folder for the fact and audit tables")
    load.add_argument("--mode", default="errorifexists", choices=["errorifexists", "append", "overwrite"])

    stream = sub.add_parser("stream", help="load records into fact tables as their files arrive")
    stream.add_argument("--root", required=True, help="folder with the landing folders originations and loan_payments")
    stream.add_argument("--landing-format", default="json", choices=["json", "parquet"])
    stream.add_argument("--out", required=True, help="warehouse folder for the fact tables and checkpoints")
    stream.add_argument("--drain", action="store_true", help="stop when all files there are have been loaded")
    for command in (load, stream):
        command.add_argument("--table-format", default="parquet", help="format of the written tables")
        command.add_argument("--check", action="store_true", help="run the data checks on the written tables")

    mask = sub.add_parser("mask", help="write a catalogued dataset as masked CSV")
    mask.add_argument("--root", required=True, help="folder holding the catalog and its sources")
    mask.add_argument("--dataset", default="players")
    mask.add_argument("--out", required=True, help="folder for the dataset's destination")

    report = sub.add_parser("report", help="run a report over the landed tables")
    report.add_argument("name", choices=sorted(REPORTS))
    report.add_argument("--root", required=True)
    report.add_argument("--out", help="write the report here instead of showing it")
    report.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    report.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    report.add_argument("--start", help="first day of the range (ISO date), for ranged reports")
    report.add_argument("--end", help="last day of the range (ISO date), for ranged reports")
    report.add_argument("--as-of", dest="as_of", help="reporting date (ISO date), for servicing reports")
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    spark = build_session(args.master)
    if args.command == "load":
        options = {"mode": args.mode, "fmt": args.table_format}
        batch.load_originations(spark, loans.originations(spark, args.root), args.out, **options).show(truncate=False)
        batch.load_payments(spark, loans.loan_payments(spark, args.root), args.out, **options).show(truncate=False)
        names = (FACT_ORIGINATIONS, FACT_INSTALLMENTS, FACT_PAYMENTS)
        tables = {name: read_path(spark, f"{args.out}/{name}", args.table_format) for name in names}
    elif args.command == "stream":
        landed = {
            name: streams.read_landing(spark, f"{args.root}/{name}", schema, args.landing_format)
            for name, schema in (("originations", ORIGINATION_RECORD), ("loan_payments", PAYMENT_RECORD))
        }
        streams.run_streaming_load(
            spark, landed["originations"], landed["loan_payments"], args.out, f"{args.out}/_checkpoints",
            streams.DRAIN if args.drain else None, args.table_format,
        )
        tables = streams.streamed_tables(spark, args.out, args.table_format)
    elif args.command == "mask":
        print(masking.mask_dataset(spark, args.root, args.dataset, args.out))
    else:
        query = REPORTS[args.name]
        accepted = inspect.signature(query).parameters
        options = {k: v for k, v in (("start", args.start), ("end", args.end), ("as_of", args.as_of)) if v}
        unknown = [k for k in options if k not in accepted]
        if unknown:
            raise SystemExit(f"report {args.name} does not take {', '.join(unknown)}")
        result = query(spark, args.root, **options)
        if args.out:
            writer = result.write.mode("overwrite").format(args.format)
            if args.format == "csv":
                writer = writer.option("header", "true")
            writer.save(args.out)
        else:
            result.show(args.show, truncate=False)
    if args.command in ("load", "stream") and args.check:
        check_fact_tables(tables[FACT_ORIGINATIONS], tables[FACT_INSTALLMENTS], tables[FACT_PAYMENTS]).show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
