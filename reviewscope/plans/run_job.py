"""Command-line launcher for the whole jobs, for use with spark-submit.

    spark-submit reviewscope/plans/run_job.py top_words_csv_job --input IN --output OUT
    spark-submit reviewscope/plans/run_job.py appreciation_table_job --input IN --output OUT --database DB

The session comes from spark-submit's configuration; ``--checkpoint-dir`` sets
``spark.checkpoint.dir`` when the cluster configuration does not.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from reviewscope.plans import jobs

JOBS = {
    name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__ and name.endswith(("_job", "_jobs_all"))
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run one review job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--input", required=True, help="raw files or line table of the exports or extract; for jobs on stored reviews, the review table")
    parser.add_argument("--output", help="output folder")
    parser.add_argument("--database", help="database for the named-table jobs")
    parser.add_argument("--table", help="stored review table to merge into")
    parser.add_argument("--checkpoint-dir", help="shared folder for checkpoints, if the cluster names none")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"reviewscope-{args.job}").getOrCreate()
    if args.checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    fn = JOBS[args.job]
    params = inspect.signature(fn).parameters
    kwargs = {}
    if "output_path" in params:
        kwargs["output_path"] = args.output
    for name in ("database", "table"):
        if name in params:
            kwargs[name] = getattr(args, name)
    missing = [k for k, v in kwargs.items() if v is None]
    if missing:
        parser.error(f"{args.job} needs {', '.join('--' + m.split('_')[0] for m in missing)}")
    result = fn(spark, args.input, **kwargs)
    result.show(20, truncate=False)


if __name__ == "__main__":
    main()
