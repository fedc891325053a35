"""Command line: compute a dataset, or land the feeds and run a streaming refresh.

    python -m stratum list
    python -m stratum dataset gold_orders_by_date --input /data/tables --output /data/out/gold --show 20
    python -m stratum refresh --input /data/tables
"""

from __future__ import annotations

import argparse
import inspect
import sys

from stratum import datasets
from stratum.session import build_session


def _dataset_names() -> list[str]:
    return sorted(name for name, fn in vars(datasets).items()
                  if inspect.isfunction(fn) and fn.__module__ == datasets.__name__ and not name.startswith("_")
                  and list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"]
                  and name != "landed_lakehouse")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="stratum", description=__doc__.splitlines()[0])
    parser.add_argument("--master", default="local[*]", help="Spark master for a local session")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the datasets")
    ds = sub.add_parser("dataset", help="compute one dataset")
    ds.add_argument("name", choices=_dataset_names())
    ds.add_argument("--input", required=True, help="folder with one Parquet table per input name")
    ds.add_argument("--output", help="write the result here as Parquet (overwrite)")
    ds.add_argument("--show", type=int, default=0, help="print this many rows")
    rf = sub.add_parser("refresh", help="land the feeds and run one streaming refresh")
    rf.add_argument("--input", required=True)
    rf.add_argument("--strict", action="store_true", help="turn the notification fail rule on")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(_dataset_names()))
        return 0
    spark = build_session(args.master)
    if args.command == "dataset":
        df = getattr(datasets, args.name)(spark, args.input)
        if args.output:
            df.write.mode("overwrite").parquet(args.output)
        if args.show:
            df.show(args.show, truncate=False)
        if not args.output and not args.show:
            print(df.count())
        return 0
    house = datasets.landed_lakehouse(spark, args.input, strict=args.strict)
    house.refresh()
    house.sizes().show(100, truncate=False)
    print(house.timings)
    return 0


if __name__ == "__main__":
    sys.exit(main())
