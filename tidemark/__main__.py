"""Runs one job over a folder of source tables.

    python -m tidemark kpi_trend /path/to/tables --show 20
    python -m tidemark daily_symbol_summary /path/to/tables --output /path/to/out

The master and resources come from ``spark-submit`` or the environment; the
job's result is written as Parquet to ``--output`` or printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tidemark import jobs
from tidemark.session import get_session


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__
        and not name.startswith("_")
        and list(inspect.signature(fn).parameters) == ["spark", "source_dir"]
        and name not in ("raw_ticks", "data_clock")
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tidemark", description="Run a tick job over a folder of tables.")
    parser.add_argument("job", choices=job_names(), metavar="job", help="job name, e.g. kpi_trend")
    parser.add_argument("source_dir", help="folder holding bronze_ticks.parquet and the other tables")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)

    spark = get_session(app_name=f"tidemark-{args.job}")
    result = getattr(jobs, args.job)(spark, args.source_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
