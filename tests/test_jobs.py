"""Write jobs: outputs land where asked, replace earlier output, and keep order."""

from __future__ import annotations

import glob
import os

import pytest
from chartwise.plans import exports, reports
from tests.conftest import assert_same_rows


def read_text_parts(folder):
    """Lines of every part file below `folder`, in path order."""
    lines = []
    for part in sorted(glob.glob(os.path.join(folder, "**", "part-*"), recursive=True)):
        with open(part, newline="") as f:
            lines += f.read().split("\n")[:-1]
    return lines


def test_shard_jobs(spark, sf0001, workdir):
    lines = sorted(
        (r.file_name, r.line_no, r.value)
        for r in spark.read.parquet(os.path.join(sf0001, "chart_lines.parquet")).collect()
    )
    out = os.path.join(workdir, "shards")
    exports.run_merge_and_shard(spark, sf0001, out)
    back = []
    for k in range(1, 5):
        back += read_text_parts(os.path.join(out, f"shard={k}"))
    assert back == [v for _, _, v in lines]

    clean = os.path.join(workdir, "clean")
    exports.run_clean_merge_and_shard(spark, sf0001, clean)
    header = lines[0][2]
    for k in range(1, 5):
        got = read_text_parts(os.path.join(clean, f"shard={k}"))
        assert got[0] == header and header not in got[1:]


def test_report_job_keeps_country_order(spark, sf0001, workdir):
    report = reports.run_country_report(spark, sf0001, os.path.join(workdir, "report"))
    want = [r.line for r in report.orderBy("position").collect()]
    assert len(want) > 20 and read_text_parts(os.path.join(workdir, "report")) == want


def test_shards_without_lines_still_get_a_folder(spark, workdir):
    # Three lines cannot fill four shards; all of them are remainder and left out.
    lines = spark.createDataFrame([("f", i, f"v{i}") for i in range(3)], "file_name string, line_no bigint, value string")
    lines.write.parquet(os.path.join(workdir, "chart_lines.parquet"))
    exports.run_merge_and_shard(spark, workdir, os.path.join(workdir, "out"), remainder="drop")
    assert sorted(d for d in os.listdir(os.path.join(workdir, "out")) if d.startswith("shard=")) == [f"shard={k}" for k in range(1, 5)]
