"""Run one job from the command line and write its result as Parquet.

    python -m verity models.nb_simple /data/news --output /data/out/nb_simple
    spark-submit --py-files verity.zip verity/__main__.py corpus.corpus_profile /data/news --show 20

The job is named ``<module>.<function>`` within ``verity.plans``; every job
takes the session and the folder holding the tables.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def resolve(job: str):
    module, _, name = job.rpartition(".")
    if not module:
        raise SystemExit(f"name a job as <module>.<function>, for example models.nb_simple, not {job!r}")
    fn = getattr(importlib.import_module(f"verity.plans.{module}"), name, None)
    if not callable(fn):
        raise SystemExit(f"no job {name!r} in verity.plans.{module}")
    return fn


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="verity", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<module>.<function> in verity.plans, e.g. models.train_all_variants")
    parser.add_argument("base_dir", help="folder holding real_news.parquet, fake_news.parquet, ...")
    parser.add_argument("--output", help="write the result here as Parquet (the path must not exist)")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"verity {args.job}").getOrCreate()
    result = resolve(args.job)(spark, args.base_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=80)


if __name__ == "__main__":
    main()
