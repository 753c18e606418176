"""Command line: run one job over a folder of landed tables and write its result.

    python -m tidemark <module>.<job> <data_dir> <output_dir> [--format parquet|json|csv]

`<module>` is one of tidemark.plans' modules (messages, table, offsets,
words, queue, ages, sketches, cdc) or tidemark.streaming's (feeds,
counts); for example `table.index_state` or `cdc.user_ingest`.
"""

from __future__ import annotations

import argparse
import importlib

from tidemark.session import local_session

PACKAGES = {
    "messages": "tidemark.plans", "table": "tidemark.plans", "offsets": "tidemark.plans", "words": "tidemark.plans",
    "queue": "tidemark.plans", "ages": "tidemark.plans", "sketches": "tidemark.plans", "cdc": "tidemark.plans",
    "feeds": "tidemark.streaming", "counts": "tidemark.streaming",
}


def main() -> None:
    parser = argparse.ArgumentParser(prog="tidemark", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="module.function, e.g. table.index_state")
    parser.add_argument("data_dir", help="folder holding <table>.parquet files")
    parser.add_argument("output_dir", help="where the result is written")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--master", default=None, help="Spark master for a local run, e.g. local[8]")
    args = parser.parse_args()
    module_name, _, func_name = args.job.partition(".")
    if module_name not in PACKAGES or not func_name:
        parser.error(f"unknown job {args.job!r}")
    job = getattr(importlib.import_module(f"{PACKAGES[module_name]}.{module_name}"), func_name)
    if args.master:
        spark = local_session(cores=args.master.removeprefix("local[").removesuffix("]"))
    else:
        from pyspark.sql import SparkSession

        spark = SparkSession.builder.getOrCreate()
    job(spark, args.data_dir).write.mode("errorifexists").format(args.format).save(args.output_dir)


if __name__ == "__main__":
    main()
