"""Run the jobs from the command line.

    python -m tabular_insights basket-report --tables /data/tables --out /data/reports/baskets
    python -m tabular_insights listing-report --tables /data/tables --out /data/reports/listings
    python -m tabular_insights flower-classifier --tables /data/tables --out /data/reports/flowers
    python -m tabular_insights ingest-baskets --landing /data/landing --out /data/baskets \\
        --checkpoint /data/checkpoints/ingest [--continuous]
    python -m tabular_insights query top_products --tables /data/tables --out /data/results/top

The session takes its settings from the environment (``PYSPARK_SUBMIT_ARGS``, or the cluster's
defaults when the package is shipped with ``--py-files``); ``spark.checkpoint.dir`` should name a
folder every executor can reach.
"""

from __future__ import annotations

import argparse
import json
import logging

from pyspark.sql import SparkSession

from tabular_insights.config import read_table
from tabular_insights.plans.basket_report import BasketOutputs, basket_report
from tabular_insights.plans.catalog import QUERIES
from tabular_insights.plans.flower_classifier import flower_classifier
from tabular_insights.plans.listing_report import ListingOutputs, listing_report
from tabular_insights.sources import sample_rows
from tabular_insights.streaming import baskets as stream_baskets
from tabular_insights.streaming import read_landing


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tabular_insights", description=__doc__.split("\n")[0])
    jobs = parser.add_subparsers(dest="job", required=True)
    for name in ("basket-report", "listing-report", "flower-classifier"):
        job = jobs.add_parser(name)
        job.add_argument("--tables", required=True, help="folder holding <table>.parquet")
        job.add_argument("--out", required=True, help="folder for the job's outputs")
    query = jobs.add_parser("query", help="run one batch query and write its result as Parquet")
    query.add_argument("name", choices=sorted(QUERIES))
    query.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    query.add_argument("--out", required=True, help="Parquet output, replaced if present")
    ingest = jobs.add_parser("ingest-baskets")
    ingest.add_argument("--landing", required=True, help="folder where basket line files land")
    ingest.add_argument("--out", required=True, help="parsed basket table")
    ingest.add_argument("--checkpoint", required=True, help="stream progress and state")
    ingest.add_argument("--continuous", action="store_true", help="keep running instead of draining and stopping")
    args = parser.parse_args(argv)

    logging.basicConfig(level=logging.INFO)
    spark = SparkSession.builder.appName(f"tabular-insights-{args.job}").getOrCreate()
    if args.job == "basket-report":
        top = basket_report(read_table(spark, args.tables, "basket_lines"), BasketOutputs.under(args.out))
        print(json.dumps([row.asDict() for row in top.collect()]))
    elif args.job == "listing-report":
        summary = listing_report(read_table(spark, args.tables, "listings"), ListingOutputs.under(args.out))
        print(json.dumps(summary.first().asDict()))
    elif args.job == "flower-classifier":
        samples = sample_rows(read_table(spark, args.tables, "sample_lines"))
        _, run = flower_classifier(samples, read_table(spark, args.tables, "new_samples"), f"{args.out}/predictions")
        print(json.dumps({k: v for k, v in vars(run).items()}))
    elif args.job == "query":
        QUERIES[args.name](spark, args.tables).write.mode("overwrite").parquet(args.out)
        print(json.dumps({"query": args.name, "rows": spark.read.parquet(args.out).count(), "out": args.out}))
    else:
        schema = "line_id long, store_code string, bought_at timestamp, received_at timestamp, line string"
        stream = read_landing(spark, args.landing, spark.createDataFrame([], schema).schema)
        query = stream_baskets.ingest_baskets(stream, args.out, args.checkpoint, until_idle=not args.continuous)
        if args.continuous:
            query.awaitTermination()


if __name__ == "__main__":
    main()
