"""Command line: run the daily refresh or a partial rebuild with spark-submit.

    spark-submit --py-files mercato.zip -m mercato refresh --raw RAW --lake LAKE [--at T]
    python -m mercato rebuild --lake LAKE --layers silver gold
"""

from __future__ import annotations

import argparse
import datetime as dt

from mercato.plans.pipeline import STEPS, full_refresh, rebuild_layers, run_time_now
from mercato.session import create_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="mercato")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="raw CSV files to bronze, silver, gold and exports")
    refresh.add_argument("--raw", required=True, help="folder holding the entity CSV files")
    refresh.add_argument("--lake", required=True, help="lake folder (bronze/silver/gold/exports)")
    refresh.add_argument("--at", help="run time, ISO-8601 without zone (default: now, UTC)")
    refresh.add_argument("--until", choices=STEPS, help="stop after this step")
    rebuild = sub.add_parser("rebuild", help="rebuild silver and/or gold from stored bronze")
    rebuild.add_argument("--lake", required=True)
    rebuild.add_argument("--layers", nargs="+", choices=("silver", "gold"),
                         default=["silver", "gold"])
    args = parser.parse_args(argv)

    spark = create_session("mercato")
    if args.command == "refresh":
        at = dt.datetime.fromisoformat(args.at) if args.at else run_time_now()
        kpis = full_refresh(spark, args.raw, args.lake, at, until=args.until)
        if kpis is not None:
            kpis.show(truncate=False)
    else:
        rebuild_layers(spark, args.lake, tuple(args.layers)).show(truncate=False)


if __name__ == "__main__":
    main()
