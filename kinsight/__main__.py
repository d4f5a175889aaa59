"""Run one job from the command line.

    python -m kinsight top_page_per_user /data/tables --out /data/results/top_pages
    python -m kinsight --list

The job reads its tables from the data folder and its result is written to
``--out`` as Parquet (``--format tsv`` for headerless tab-separated text).
``--more-than`` and ``--min-users`` set the thresholds of the jobs that have them,
``--out-dir`` the folder for the files that some jobs write besides their result.
On a cluster, submit with spark-submit and set ``spark.checkpoint.dir`` to a
shared folder.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from kinsight.plans import kin_jobs, raw_jobs, visit_jobs

MODULES = (visit_jobs, raw_jobs, kin_jobs)


def jobs() -> dict:
    """Every job by name (the function name without ``_job``)."""
    return {name[:-4]: getattr(m, name) for m in MODULES for name in dir(m) if name.endswith("_job")}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="kinsight", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("data_dir", nargs="?", help="folder holding the input tables")
    parser.add_argument("--out", help="folder for the result")
    parser.add_argument("--format", choices=["parquet", "tsv"], default="parquet")
    parser.add_argument("--more-than", type=int, help="count only pages a user visited more often than this")
    parser.add_argument("--min-users", type=int, help="count only pages with at least this many users")
    parser.add_argument("--out-dir", help="folder for the job's own files, such as bad lines or one folder per answer")
    parser.add_argument("--master", default=None, help="Spark master (default: from spark-submit, else local[*])")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)

    available = jobs()
    if args.list or not args.job:
        for name, fn in sorted(available.items()):
            print(f"{name:48s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in available or not args.data_dir or not args.out:
        parser.error("give a known job, a data folder and --out")
    options = {k: v for k in ("more_than", "min_users", "out_dir") if (v := getattr(args, k)) is not None}
    if unknown := options.keys() - inspect.signature(available[args.job]).parameters:
        parser.error(f"{args.job} does not take --{sorted(unknown)[0].replace('_', '-')}")

    from pyspark import SparkConf
    from pyspark.sql import SparkSession

    from kinsight.sources.tsv import write_tsv

    builder = SparkSession.builder.appName(f"kinsight-{args.job}")
    if args.master:
        builder = builder.master(args.master)
    elif not SparkConf().contains("spark.master"):
        # not launched by spark-submit: run in this process
        builder = builder.master("local[*]")
    spark = builder.getOrCreate()
    result = available[args.job](spark, args.data_dir, **options)
    if args.format == "tsv":
        write_tsv(result, args.out)
    else:
        result.write.parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
