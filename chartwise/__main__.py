"""Command line: run one query over a data set and show or write its result.

    python -m chartwise region_profile /data/charts --format show
    spark-submit --py-files chartwise.zip chartwise/__main__.py \
        country_profile /data/charts --out /out/profile
    python -m chartwise country_profile_csv_files /data/exports

The session comes from SparkSession.builder.getOrCreate(), so spark-submit
settings (master, memory, spark.checkpoint.dir) apply.
"""

from __future__ import annotations

import argparse
import sys

from chartwise.plans import (
     exports, files, markets, reports, totals, tracks, variety,
)

# Queries over a folder of export files (text or CSV).
FOLDER_QUERIES = {
    "scan_export_lines": files.scan_export_lines,
    "scan_export_csv": files.scan_export_csv,
    "country_profile_text_files": files.country_profile_text_files,
    "country_profile_csv_files": files.country_profile_csv_files,
    "country_profile_csv_files_strict": files.country_profile_csv_files_strict,
}

# Queries over a data set folder (chart_rows/chart_lines/markets parquet tables).
QUERIES = {
    "country_report": reports.country_report,
    "country_report_lines": reports.country_report_lines,
    "metric_listing": reports.metric_listing,
    "region_profile": markets.region_profile,
    "market_coverage": markets.market_coverage,
    "merge_and_shard": exports.merge_and_shard,
    "merge_and_shard_drop_remainder": exports.merge_and_shard_drop_remainder,
    "clean_merge_and_shard": exports.clean_merge_and_shard,
    "shard_manifest": exports.shard_manifest,
    "country_profile_per_shard": exports.country_profile_per_shard,
    "merged_export": exports.merged_export,
    "clean_merged_export": exports.clean_merged_export,
    "country_totals_upsert": totals.country_totals_upsert,
    "market_rolling_tracks": variety.market_rolling_tracks,
    "track_identity": tracks.track_identity,
    "track_attribute_history": tracks.track_attribute_history,
}


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="chartwise", description=__doc__.split("\n")[0])
    parser.add_argument("query", choices=sorted(QUERIES | FOLDER_QUERIES))
    parser.add_argument("folder", help="folder of the data set's parquet tables or, for file queries, of export files")
    parser.add_argument("--out", help="write the result here (replacing earlier output)")
    parser.add_argument("--format", choices=("parquet", "csv", "show"), default=None)
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"chartwise {args.query}").getOrCreate()
    result = (QUERIES | FOLDER_QUERIES)[args.query](spark, args.folder)
    fmt = args.format or ("parquet" if args.out else "show")
    if fmt == "show":
        result.show(50, truncate=False)
    elif not args.out:
        parser.error("--out is needed to write parquet or csv")
    elif fmt == "parquet":
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.write.mode("overwrite").option("header", "true").option("escape", '"').csv(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
