"""Command line: run one job on a source folder.

    python -m cartstar revenue_by_country /data/shop --master "local[8]" --show 20
    python -m cartstar top_products /data/shop --output /data/out/top_products
    spark-submit --py-files cartstar.zip --conf spark.checkpoint.dir=<shared folder> \
        cartstar/__main__.py build_warehouse /data/shop

Without ``--output`` or ``--show`` the job runs to completion and its row
count is printed; jobs of the stored layers write their tables either way.
"""

from __future__ import annotations

import argparse
import inspect

from cartstar import jobs
from cartstar.session import build_session


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if not name.startswith("_") and fn.__module__ == jobs.__name__)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cartstar", description="Run one cartstar job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("source_dir", help="folder holding behavior_log, ip_locations, "
                                           "product_catalog and currency_rates as <name>.parquet")
    parser.add_argument("--output", help="write the result here as Parquet (replacing nothing: "
                                         "the folder must not exist)")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; leave unset under spark-submit")
    args = parser.parse_args(argv)

    spark = build_session(f"cartstar-{args.job}", master=args.master)
    result = getattr(jobs, args.job)(spark, args.source_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.output and not args.show:
        print(f"{args.job}: {result.count()} rows")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
