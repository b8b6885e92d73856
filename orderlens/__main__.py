"""Command line: run the whole chain, one stage job, or one query.

    python -m orderlens full-refresh --data /data/shop --out /shared/run
    python -m orderlens job rfm_segment_build --data /data/shop --out /shared/run
    python -m orderlens query segment_summary --data /data/shop [--out /shared/report]

With ``spark-submit``, pass this file's path and the same arguments. A
query's result is shown, or written as Parquet when ``--out`` is given.
"""

from __future__ import annotations

import argparse
import sys

from orderlens.plans import jobs, queries
from orderlens.session import build_session
from orderlens.sources import write_table

JOBS = {
    "raw_ingest": jobs.raw_ingest,
    "customer_feature_build": jobs.customer_feature_build,
    "rfm_segment_build": jobs.rfm_segment_build,
    "churn_model_train_select": jobs.churn_model_train_select,
    "churn_risk_scoring": jobs.churn_risk_scoring,
    "retention_90_train_score": jobs.retention_90_train_score,
    "repeat_180_train_score": jobs.repeat_180_train_score,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="orderlens", description=__doc__.splitlines()[0])
    parser.add_argument("command", choices=["full-refresh", "job", "query"])
    parser.add_argument("name", nargs="?", help="job or query name")
    parser.add_argument("--data", required=True, help="folder holding {table}.parquet files")
    parser.add_argument("--out", help="output folder")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; omit under spark-submit")
    parser.add_argument("--no-resume", action="store_true", help="rerun finished stages")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    if args.command == "full-refresh":
        jobs.full_refresh_run(spark, args.data, args.out, resume=not args.no_resume).show(truncate=False)
    elif args.command == "job":
        if args.name not in JOBS:
            parser.error(f"job must be one of {sorted(JOBS)}")
        JOBS[args.name](spark, args.data, args.out).show(20, truncate=False)
    else:
        fn = getattr(queries, args.name or "", None)
        if not callable(fn) or args.name.startswith("_") or args.name == "tables":
            parser.error("unknown query")
        result = fn(spark, args.data)
        if args.out:
            write_table(result, args.out)
        else:
            result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
