"""Command line: run the whole refresh, or any job over a folder of input tables.

    spark-submit --py-files vaxlake.zip vaxlake/cli.py refresh LOCATIONS_CSV SERIES_JSON LAKE_ROOT
    spark-submit --py-files vaxlake.zip vaxlake/cli.py job monthly_leaderboard TABLES_DIR OUTPUT_DIR
    python -m vaxlake jobs

``refresh`` publishes the five layer tables under LAKE_ROOT and prints the gold rows.
``job`` runs one job from ``vaxlake.plans.jobs`` and writes its rows as Parquet.
"""

from __future__ import annotations

import argparse
import sys

from vaxlake.config import TOP_N, Layout, RunContext


def job_names() -> list[str]:
    from vaxlake.plans import jobs

    return sorted(n[: -len("_job")] for n in dir(jobs) if n.endswith("_job"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="vaxlake", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="rebuild bronze, silver and gold from the raw files")
    refresh.add_argument("locations_csv")
    refresh.add_argument("series_json")
    refresh.add_argument("lake_root")
    refresh.add_argument("--top-n", type=int, default=TOP_N)
    refresh.add_argument("--suffix", default="", help="appended to the database names")
    refresh.add_argument("--json-lines", action="store_true", help="series files hold one document per line")
    run = sub.add_parser("job", help="run one job over a folder of input tables")
    run.add_argument("name", choices=job_names())
    run.add_argument("tables_dir")
    run.add_argument("output_dir")
    sub.add_parser("jobs", help="list the job names")
    args = parser.parse_args(argv)

    if args.command == "jobs":
        print("\n".join(job_names()))
        return 0

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"vaxlake {args.command}").getOrCreate()
    if args.command == "refresh":
        from vaxlake.plans.layers import full_refresh

        sfx = args.suffix
        layout = Layout(args.lake_root, f"bronze{sfx}", f"silver{sfx}", f"gold{sfx}")
        ctx = RunContext(layout=layout, top_n=args.top_n)
        gold = full_refresh(spark, args.locations_csv, args.series_json, ctx, multi_line=not args.json_lines)
        gold.orderBy("year", "rank_top").show(max(gold.count(), 1), truncate=False)
    else:
        from vaxlake.plans import jobs

        getattr(jobs, f"{args.name}_job")(spark, args.tables_dir).write.mode("errorifexists").parquet(args.output_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
