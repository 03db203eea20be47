"""Command-line entry points for the three model stages and the one-session run.

    spark-submit tarmac/cli.py prepare  --flights F --carriers C --out LABELLED
    spark-submit tarmac/cli.py train    --labelled LABELLED --test TEST --model MODEL
    spark-submit tarmac/cli.py evaluate --model MODEL --test TEST --metrics METRICS
    spark-submit tarmac/cli.py one-shot --flights F --carriers C --out ROOT
    spark-submit tarmac/cli.py reports  --flights F --carriers C --out ROOT
    spark-submit tarmac/cli.py ingest   --flights F --out ROOT

(or ``python -m tarmac.cli ...`` for a local session).

Inputs ending in ``.csv`` (or folders of CSV files, with ``--csv``) are read
by header name with every field as text; anything else is read as Parquet.
``evaluate`` exits with status 1 when the model fails its quality gate, after
the metrics record has been written.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

from tarmac.sources.feed import read_feed_csv, read_lookup_csv


def _read(spark: SparkSession, path: str, csv: bool, lookup: bool) -> DataFrame:
    if csv or path.lower().endswith(".csv"):
        return read_lookup_csv(spark, path) if lookup else read_feed_csv(spark, path)
    return spark.read.parquet(path)


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tarmac")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("prepare", "one-shot", "reports"):
        p = sub.add_parser(name)
        p.add_argument("--flights", required=True)
        p.add_argument("--carriers", required=True)
        p.add_argument("--out", required=True)
        p.add_argument("--csv", action="store_true", help="read inputs as CSV folders")
        p.add_argument("--fraction", type=float, default=0.1)
        p.add_argument("--seed", type=int, default=42)
    p = sub.add_parser("ingest")
    p.add_argument("--flights", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--csv", action="store_true", help="read the input as a CSV folder")
    p = sub.add_parser("train")
    p.add_argument("--labelled", required=True)
    p.add_argument("--test", required=True)
    p.add_argument("--model", required=True)
    p.add_argument("--seed", type=int, default=42)
    p = sub.add_parser("evaluate")
    p.add_argument("--model", required=True)
    p.add_argument("--test", required=True)
    p.add_argument("--metrics", required=True)
    p.add_argument("--threshold", type=float, default=0.5)
    args = parser.parse_args(argv)

    from tarmac.plans import jobs

    spark = spark or SparkSession.builder.appName(f"tarmac-{args.command}").getOrCreate()
    if args.command in ("prepare", "one-shot", "reports"):
        flights = _read(spark, args.flights, args.csv, lookup=False)
        carriers = _read(spark, args.carriers, args.csv, lookup=True)
        if args.command == "prepare":
            jobs.prepare(flights, carriers, args.out, args.fraction, args.seed)
        elif args.command == "one-shot":
            jobs.one_shot(spark, flights, carriers, args.out, args.fraction, args.seed).show()
        else:
            from tarmac.operators.cleaning import clean_flights
            from tarmac.operators.reports import delay_reports
            from tarmac.session import checkpointed
            from tarmac.sources.sinks import write_single_csv

            built = delay_reports(clean_flights(flights, carriers), stored=checkpointed)
            for name in ("daily", "carrier", "airport"):
                write_single_csv(built[name], f"{args.out}/{name}")
        return 0
    if args.command == "ingest":
        from tarmac.operators.ingest import ingest_feed

        typed, rejected = ingest_feed(_read(spark, args.flights, args.csv, lookup=False), args.out)
        print(f"typed rows: {typed}\nrejected rows: {rejected}")
        return 0
    if args.command == "train":
        summary = jobs.train(spark, args.labelled, args.test, args.model, args.seed)
        print(summary)
        return 0
    try:
        jobs.evaluate(spark, args.model, args.test, args.metrics, args.threshold).show()
    except jobs.QualityGateFailed as failure:
        print(failure, file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
