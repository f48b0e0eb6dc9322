"""Run one job from the command line and write its result as Parquet.

    python -m tickflow flagship.quotes_to_signals <base_dir> <out_dir>
    spark-submit --py-files tickflow.zip tickflow/__main__.py messages.summarize_quote_messages <base_dir> <out_dir>

The job is named as ``<module>.<function>``, looked up in ``tickflow.plans``
or, for streaming jobs over a table, ``tickflow.streaming.jobs`` (as
``streaming.<function>``). Every job takes ``(spark, base_dir)``.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from tickflow.config import RECOMMENDED_CONF


def resolve(job: str):
    """The job function named ``<module>.<function>``."""
    module, _, name = job.rpartition(".")
    if module == "streaming":
        mod = importlib.import_module("tickflow.streaming.jobs")
    else:
        mod = importlib.import_module(f"tickflow.plans.{module}")
    fn = getattr(mod, name, None)
    if fn is None or not callable(fn):
        raise SystemExit(f"unknown job {job!r}")
    return fn


def main(argv: list[str] | None = None) -> str:
    parser = argparse.ArgumentParser(prog="tickflow", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="<module>.<function>, e.g. flagship.quotes_to_signals")
    parser.add_argument("base_dir", help="folder holding the tables as <name>.parquet")
    parser.add_argument("out_dir", help="folder to write the result to (Parquet)")
    args = parser.parse_args(argv)
    builder = SparkSession.builder.appName(f"tickflow {args.job}")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    result = resolve(args.job)(spark, args.base_dir)
    result.write.mode("overwrite").parquet(args.out_dir)
    return args.out_dir


if __name__ == "__main__":
    main()
