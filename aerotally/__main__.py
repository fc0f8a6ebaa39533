"""Command line: run one named job over a folder of input tables.

    python -m aerotally list
    python -m aerotally top_aircraft_by_distance /data/in --show 30
    python -m aerotally flights_per_aircraft /data/in --output /data/out/per_aircraft

With ``--table`` a report or lookup reads a stored flight table instead and takes arguments:

    python -m aerotally traffic_by_day_of_month --table /data/flights --month 7
    python -m aerotally flight_by_number_and_date --table /data/flights --flight-num 97 --date 2019/3/1

Set ``spark.checkpoint.dir`` (for example with ``--conf``) to a shared folder
when running on a cluster; jobs that write keep their tables there.
"""

from __future__ import annotations

import argparse
import sys

from aerotally.operators.flight_table import read_flight_table
from aerotally.plans import REPORT_ARGUMENTS, jobs, table_report, table_reports
from aerotally.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="aerotally", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="job name, or 'list' to print the names")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("--table", help="stored flight table to report on, instead of data_dir")
    for name, kind in REPORT_ARGUMENTS.items():
        parser.add_argument(f"--{name.replace('_', '-')}", type=kind, help="argument of a report on --table")
    parser.add_argument("--output", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--show", type=int, default=20, help="rows to show (default 20)")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE",
                        help="extra Spark setting; may be repeated")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.job == "list":
        print("\n".join(sorted(table_reports() if args.table else registry)))
        return 0
    given = {name: getattr(args, name) for name in REPORT_ARGUMENTS if getattr(args, name) is not None}
    if args.table:
        if args.job not in table_reports() or args.data_dir:
            parser.error(f"no report {args.job!r} on a table, or data_dir given too; try 'list --table PATH'")
    elif args.job not in registry or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir; try 'list'")
    elif given:
        parser.error(f"only reports on --table take {', '.join(sorted(given))}")
    extra = dict(kv.split("=", 1) for kv in args.conf)
    spark = build_session(args.master, extra=extra)
    if args.table:
        try:
            result = table_report(args.job, read_flight_table(spark, args.table), given)
        except ValueError as error:
            parser.error(str(error))
    else:
        result = registry[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
