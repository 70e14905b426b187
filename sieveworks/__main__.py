"""Run one query and write its result as Parquet.

    python -m sieveworks market.find_deals /data/tables /data/out/find_deals

The first argument names a query function in ``sieveworks.plans``
(``<module>.<function>``, taking ``(spark, tables_dir)``).  The session is
the one the job was submitted with (``spark-submit``) or, when run directly
with ``--local``, a local one.
"""

from __future__ import annotations

import argparse
import importlib

from sieveworks.session import cluster_session, local_session


def resolve(name: str):
    module, _, func = name.rpartition(".")
    if not module or not func:
        raise SystemExit(f"expected <module>.<function>, got {name!r}")
    return getattr(importlib.import_module(f"sieveworks.plans.{module}"), func)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m sieveworks", description=__doc__.splitlines()[0])
    parser.add_argument("query", help="query function, e.g. market.find_deals")
    parser.add_argument("tables_dir", help="folder holding <table>.parquet files")
    parser.add_argument("out", help="new output folder (must not exist)")
    parser.add_argument("--local", action="store_true", help="run on a local session")
    args = parser.parse_args(argv)
    fn = resolve(args.query)
    spark = local_session() if args.local else cluster_session()
    fn(spark, args.tables_dir).write.mode("errorifexists").parquet(args.out)


if __name__ == "__main__":
    main()
