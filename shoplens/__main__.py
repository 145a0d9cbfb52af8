"""Command line: ``spark-submit -m shoplens <command> ...`` or ``python -m shoplens``.

Commands
    refresh CSV STORE EXPORT    raw invoice CSV to named customer segments
                                (skipped when STORE already holds scored customers)
    reports STORE               re-run the business reports of a segmentation run
"""

from __future__ import annotations

import argparse
import logging

from shoplens.plans import pipeline
from shoplens.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shoplens")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="raw invoice CSV to named customer segments")
    refresh.add_argument("csv")
    refresh.add_argument("store")
    refresh.add_argument("export")
    reports = sub.add_parser("reports", help="re-run the business reports of a run")
    reports.add_argument("store")
    args = parser.parse_args(argv)

    logging.basicConfig(level=logging.INFO, format="%(levelname)s %(name)s: %(message)s")
    spark = build_session()
    if args.command == "refresh":
        scored = pipeline.refresh_segments(spark, args.csv, args.store, args.export)
        logging.info("scored customers: %d", scored.count())
    else:
        store = pipeline.Store(args.store)
        out = pipeline.report_refresh(
            spark.read.parquet(store.scored), spark.read.parquet(store.clean), store.path("reports")
        )
        out.show(truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
