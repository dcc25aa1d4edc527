"""Run one job from the command line and write its result as Parquet.

    python -m riskspark JOB TABLES_DIR OUTPUT_PATH
    spark-submit riskspark/__main__.py JOB TABLES_DIR OUTPUT_PATH

The session comes from the environment (``spark-submit`` settings); outside
``spark-submit`` a local session is started.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from riskspark.plans import customers, features, ingest, modeling, oversight, profiling, scoring
from riskspark.plans import segments, streams

JOB_MODULES = (customers, ingest, scoring, oversight, profiling, features, modeling, segments, streams)
_NOT_JOBS = {"build_labelled_table", "build_split", "run_landing_load", "tune_forest",
             "record_run", "latest_run", "load_csv_folder", "result_sql",
             "invalid_requests"}


def jobs() -> dict:
    """Every public job function of the form (spark, tables_dir) -> DataFrame."""
    found = {}
    for module in JOB_MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if (callable(fn) and not name.startswith("_") and name not in _NOT_JOBS
                    and getattr(fn, "__module__", "") == module.__name__):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    available = jobs()
    parser = argparse.ArgumentParser(prog="riskspark", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("tables_dir", help="folder holding <table>.parquet")
    parser.add_argument("output", help="where to write the result (Parquet)")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession()
    if spark is None:
        from riskspark.session import build_session
        spark = build_session()
    result = available[args.job](spark, args.tables_dir)
    result.write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
