"""Run one job from the command line.

    python -m kwhouse JOB FOLDER [--show N] [--output PATH]

JOB is a job name such as ``etl_warehouse_load`` or ``monthly_energy_by_city``
(``python -m kwhouse --list`` prints them); FOLDER holds the input tables.
The result is shown, or written as Parquet to PATH.
"""

from __future__ import annotations

import argparse
import sys

from kwhouse.plans import additions, checks, exports, ingest, reports, staging, streams, summaries, usage, warehouse

MODULES = (staging, warehouse, reports, summaries, checks, ingest, additions, exports, streams, usage)


def jobs() -> dict:
    """Public job functions of the plans modules, by name."""
    out = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", "") != module.__name__:
                continue
            code = getattr(fn, "__code__", None)
            returns = getattr(fn, "__annotations__", {}).get("return")
            if code is not None and code.co_varnames[:2] == ("spark", "folder") and returns == "DataFrame":
                out[name] = fn
    for name in ("dim_user_etl", "dim_vehicle_etl", "dim_station_etl", "dim_time_etl", "dim_environment_etl",
                 "dim_user_elt", "dim_vehicle_elt", "dim_station_elt", "dim_time_elt", "dim_environment_elt",
                 "fact_load_etl", "fact_load_elt", "repair_battery", "derive_daypart", "drop_outliers"):
        out[name] = getattr(warehouse, name)
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m kwhouse", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--show", type=int, default=50, help="rows to show (default 50)")
    parser.add_argument("--output", help="write the result as Parquet to this new folder instead")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    table = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(table)))
        return 0
    if args.job not in table or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; see --list")
    from kwhouse.session import build_session

    spark = build_session(f"kwhouse {args.job}")
    result = table[args.job](spark, args.folder)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
