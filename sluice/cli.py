"""Command line: run one job over a tables folder and show or save its result.

    python -m sluice validate_files /data/tables --show 20
    python -m sluice intake_run /data/tables --out /data/results/intake
    python -m sluice --list
"""

from __future__ import annotations

import argparse
import sys

from sluice.plans import catalog, exports, intake, jurisdictions, reports, staging
from sluice.session import build_session
from sluice.streaming import activity
from sluice.streaming import intake as streaming_intake

MODULES = (intake, catalog, exports, reports, staging, jurisdictions)


def jobs() -> dict:
    """Every job of the form ``job(spark, tables_dir)`` by name."""
    found = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not name.startswith("_"):
                code = getattr(fn, "__code__", None)
                if code is not None and code.co_varnames[:2] == ("spark", "tables_dir"):
                    found[name] = fn
    found["upload_activity_stream"] = activity.upload_activity_stream
    found["intake_stream"] = streaming_intake.intake_stream
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="sluice", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", default=None, help="Spark master (default: the environment's)")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(available))
        return 0
    if args.job not in available or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables folder; see --list")
    spark = build_session(args.master) if args.master else build_session()
    result = available[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
