"""Command line: ``python -m assayframe COMMAND ...``; any failure ends with a non-zero exit status."""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from assayframe.plans import jobs


def arguments(argv: list[str] | None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="assayframe", description="Prepare chemical screening data for machine learning.")
    commands = parser.add_subparsers(dest="command", required=True)
    for name, text in (
        ("ingest", "a folder of .zip or .sdf files and one .txt label sheet to compounds, assays and quarantine"),
        ("consolidate", "compounds and assays to compound_ids, assay_ids and flattened"),
        ("features", "flattened to a feature table"),
        ("run", "ingest, consolidate and features in turn"),
    ):
        command = commands.add_parser(name, help=text)
        command.add_argument("input", help="input folder")
        command.add_argument("output", help="output folder")
        command.add_argument("--overwrite", action="store_true", help="replace existing outputs")
        if name in ("ingest", "run"):
            command.add_argument("--manifest", required=True, help="source, fold and id_property of each file: Parquet, or CSV with a header")
        if name in ("features", "run"):
            command.add_argument("--type", default="element", help="feature type (default: element)")
            command.add_argument("--num-partitions", type=int, help="partitions to compute features in (default: Spark's choice)")
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> None:
    given = arguments(argv)
    spark = SparkSession.builder.appName(f"assayframe {given.command}").getOrCreate()
    mode = "overwrite" if given.overwrite else "errorifexists"
    if given.command in ("ingest", "run"):
        csv = given.manifest.endswith(".csv")
        manifest = spark.read.csv(given.manifest, header=True) if csv else spark.read.parquet(given.manifest)
    if given.command == "run":
        jobs.check_all_targets(spark, given.output, given.type, mode)
    if given.command in ("ingest", "run"):
        jobs.ingest_files(spark, given.input, manifest, given.output, mode)
    if given.command in ("consolidate", "run"):
        jobs.consolidate(spark, given.output if given.command == "run" else given.input, given.output, mode)
    if given.command in ("features", "run"):
        jobs.feature_job(spark, given.output if given.command == "run" else given.input, given.output, given.type, given.num_partitions, mode)


if __name__ == "__main__":
    main()
