"""Command line: list the jobs, or run one over a folder of tables.

    python -m quarry list
    python -m quarry run access_log_report /data/tables --show 20
    python -m quarry run ip_blocks_validate /data/tables --out /data/out/ranges

Jobs are the public functions of ``quarry.plans`` that need only a session and a
data folder. ``--out`` writes the result as Parquet (overwriting); otherwise
the first rows are printed.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import sys

from quarry import plans
from quarry.session import build_session


def jobs() -> dict[str, object]:
    """Every job of ``quarry.plans`` by name."""
    found = {}
    for info in pkgutil.iter_modules(plans.__path__):
        module = importlib.import_module(f"quarry.plans.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = inspect.signature(fn).parameters
            needed = [p for p, spec in params.items() if spec.default is spec.empty]
            if (fn.__module__ == module.__name__ and not name.startswith("_")
                    and needed == ["spark", "data_dir"]):
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="quarry", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=20, help="rows to print without --out")
    run.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    table = jobs()
    if args.command == "list":
        for name, fn in table.items():
            summary = (inspect.getdoc(fn) or "").strip().splitlines()
            print(f"{name:34s} {summary[0] if summary else ''}")
        return 0
    if args.job not in table:
        parser.error(f"unknown job {args.job!r}; see 'python -m quarry list'")
    spark = build_session(f"quarry-{args.job}", master=args.master)
    result = table[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
