"""Command line: run one named query over a data folder.

    python -m holdwise rebalance /data/holdings --master "local[8]" --show 20
    python -m holdwise build_derived_tables /data/holdings --checkpoint-dir hdfs:///shared/hw
    python -m holdwise report_actions /data/holdings --output /data/reports/actions

Every public function of `holdwise.queries` is a query name; `--list` prints them.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from holdwise import queries


def query_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(queries, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == queries.__name__ and name != "rebalance_from"
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="holdwise", description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?", help="query name")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--list", action="store_true", help="print the query names and exit")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default: from spark-submit")
    parser.add_argument("--checkpoint-dir", default=None, help="shared folder for written tables")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--output", default=None, help="write the result as Parquet here")
    args = parser.parse_args(argv)
    names = query_names()
    if args.list:
        print("\n".join(names))
        return 0
    if args.query not in names or not args.data_dir:
        parser.error(f"give a query name ({', '.join(names)}) and a data folder")

    from holdwise.session import build_session

    spark = build_session(args.master)
    if args.checkpoint_dir:
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    result = getattr(queries, args.query)(spark, args.data_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.output and not args.show:
        print(result.count())
    return 0


if __name__ == "__main__":
    sys.exit(main())
