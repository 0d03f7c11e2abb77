"""Command line: clean, load and report in one run.

    python -m shopstar LANDED_FOLDER WAREHOUSE [--master local[*]]
        [--no-minimum] [--on-violation fail|quarantine]

LANDED_FOLDER holds raw_users, raw_products and raw_carts as Parquet;
WAREHOUSE is the star's folder (created on first use). Prints each report's
row count and revenue, the cleaning audit and the load audit.
"""

from __future__ import annotations

import argparse

from shopstar.plans import jobs
from shopstar.plans.warehouse import Warehouse
from shopstar.session import build_session, ensure_utc
from shopstar.sources.collections import raw_carts, raw_products, raw_users


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shopstar", description=__doc__.split("\n\n")[0])
    parser.add_argument("landed")
    parser.add_argument("warehouse")
    parser.add_argument("--master", default=None)
    parser.add_argument("--no-minimum", action="store_true", help="skip the minimum-order rule")
    parser.add_argument("--on-violation", choices=["fail", "quarantine"], default="quarantine")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    ensure_utc(spark)
    run = jobs.end_to_end(
        spark,
        raw_users(spark, args.landed),
        raw_products(spark, args.landed),
        raw_carts(spark, args.landed),
        Warehouse(spark, args.warehouse),
        enforce_minimum=not args.no_minimum,
        on_violation=args.on_violation,
    )
    run.summary.show(truncate=False)
    for entity, step, position, removed, remaining in run.cleaning.audit:
        print(f"{entity:9s} {position} {step:17s} removed {removed:>10d} remaining {remaining:>10d}")
    for metric, value in run.load.audit_rows():
        print(f"{metric:22s} {value:>12d}")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
