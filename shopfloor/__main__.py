"""Command line: `python -m shopfloor <command> ...` (or through spark-submit).

Commands:
  run-reports ROOT        read ROOT/raw/{products,order_headers,order_items}.parquet (or, with
                          --format csv, the CSV tables products, orders and order_items),
                          publish the three reports under ROOT/analytics and print their totals
  generate ROOT [options] write a seeded retail dataset as CSV tables under ROOT
"""

from __future__ import annotations

import argparse
import sys

from shopfloor.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shopfloor")
    commands = parser.add_subparsers(dest="command", required=True)
    run = commands.add_parser("run-reports", help="compute and publish the three reports")
    run.add_argument("root", help="lake root holding raw/ and analytics/")
    run.add_argument("--format", choices=("parquet", "csv"), default="parquet", help="format of the raw tables")
    gen = commands.add_parser("generate", help="write a seeded retail dataset as CSV")
    gen.add_argument("root")
    gen.add_argument("--seed", type=int, default=123)
    gen.add_argument("--stores", type=int, default=10)
    gen.add_argument("--products", type=int, default=150)
    gen.add_argument("--customers", type=int, default=500)
    gen.add_argument("--orders", type=int, default=4000)
    gen.add_argument("--max-items", type=int, default=6)
    args = parser.parse_args(argv)

    spark = build_session()
    if not spark.sparkContext.getCheckpointDir() and not spark.conf.get("spark.checkpoint.dir", None):
        # Intermediate tables go to a folder under the lake root, which the
        # whole cluster can reach, when the session names no shared folder.
        spark.sparkContext.setCheckpointDir(f"{args.root.rstrip('/')}/_work")
    try:
        if args.command == "run-reports":
            from shopfloor.plans.jobs import run_reports_in_lake

            run_reports_in_lake(spark, args.root, args.format).show(truncate=False)
        else:
            from shopfloor.plans.generation import generate_dataset

            generate_dataset(
                spark,
                args.root,
                stores=args.stores,
                products=args.products,
                customers=args.customers,
                orders=args.orders,
                max_items=args.max_items,
                seed=args.seed,
            ).show(truncate=False)
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
