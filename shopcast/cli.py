"""Run one named job and write its result: ``spark-submit shopcast/cli.py JOB TABLES_DIR OUT``.

The session comes from ``spark-submit`` (master, memory, ``spark.checkpoint.dir``);
without one, a local session is started. The job's result is written to OUT as
Parquet, replacing earlier output there.
"""

from __future__ import annotations

import argparse
import inspect
import os
import sys

if __package__ in (None, ""):
    sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from pyspark.sql import SparkSession

from shopcast import jobs


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters) == ["spark", "tables_dir"]
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Run a shopcast job over a folder of input tables.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("tables_dir", help="folder with daily_sales, products, product_categories, forecast_grid")
    parser.add_argument("out", help="where to write the job's result (Parquet)")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or SparkSession.builder.appName(f"shopcast-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.tables_dir)
    result.write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
