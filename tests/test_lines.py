"""Line-by-line queries against a plain-Python statement of the rules."""

from __future__ import annotations

import os
from collections import defaultdict

import pandas as pd
import pytest

from chartwise.functions.records import split_record
from chartwise.operators.lines import classify_lines, good_lines
from chartwise.plans import exports
from chartwise.schema import DEFAULT_HEADER
from tests import brute
from tests.conftest import assert_same_rows


def table(tables_dir, name):
    return pd.read_parquet(os.path.join(tables_dir, f"{name}.parquet"))


def ordered_lines(tables_dir):
    return table(tables_dir, "chart_lines").sort_values(["file_name", "line_no"]).reset_index(drop=True)


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_merge_and_shard(spark, request, which):
    d = request.getfixturevalue(which)
    lines = ordered_lines(d)
    n = len(lines)
    size = n // 4
    expected = [
        (4 if size == 0 else min(i // size, 3) + 1, i, fn, ln, v)
        for i, (fn, ln, v) in enumerate(zip(lines.file_name, lines.line_no, lines.value))
    ]
    got = [tuple(r) for r in exports.merge_and_shard(spark, d).collect()]
    assert sorted(got, key=lambda r: r[1]) == expected
    dropped = [r for r in expected if r[1] < 4 * size]
    dropped = [(r[1] // size + 1, *r[1:]) for r in dropped]
    got = [tuple(r) for r in exports.merge_and_shard_drop_remainder(spark, d).collect()]
    assert sorted(got, key=lambda r: r[1]) == dropped


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_clean_merged_export(spark, request, which):
    d = request.getfixturevalue(which)
    lines = ordered_lines(d)
    header = lines.value.iloc[0]
    body = [(fn, ln, brute.drop_cr(v)) for fn, ln, v in zip(lines.file_name, lines.line_no, lines.value)
            if brute.classify(v, header)[0] is None and not brute.classify(v, header)[1]]
    expected = [(0, lines.file_name.iloc[0], int(lines.line_no.iloc[0]), header)] + [
        (i + 1, *r) for i, r in enumerate(body)
    ]
    got = sorted(tuple(r) for r in exports.clean_merged_export(spark, d).collect())
    assert got == expected
    merged = [(0, lines.file_name.iloc[0], int(lines.line_no.iloc[0]), header)] + [
        (i + 1, fn, ln, v) for i, (fn, ln, v) in enumerate(
            (fn, ln, v) for fn, ln, v in zip(lines.file_name, lines.line_no, lines.value)
            if brute.trim(v) != brute.trim(header))
    ]
    assert sorted(tuple(r) for r in exports.merged_export(spark, d).collect()) == merged


def test_shard_manifest_law(spark, sf0001):
    m = exports.shard_manifest(spark, sf0001).collect()
    n = len(table(sf0001, "chart_lines"))
    assert sum(r.n_lines for r in m) == n
    assert [r.n_lines for r in sorted(m)[:3]] == [n // 4] * 3


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_profile_per_shard(spark, request, which):
    d = request.getfixturevalue(which)
    lines = ordered_lines(d)
    header = lines.value.iloc[0]
    n = len(lines)
    size = n // 4
    groups = defaultdict(list)
    for i, v in enumerate(lines.value):
        shard = 4 if size == 0 else min(i // size, 3) + 1
        reason, is_header, key, vals = brute.classify(v, header)
        if reason is None and not is_header:
            groups[(shard, key[0])].append(vals)
    expected = [(k[0], k[1], *m, len(groups[k])) for k, m in brute.means(groups).items()]
    got = [tuple(r) for r in exports.country_profile_per_shard(spark, d).collect()]
    assert_same_rows(got, expected)


def test_a_line_is_split_once(spark):
    lines = spark.createDataFrame([("a",)], "value string")
    totals = good_lines(classify_lines(lines, DEFAULT_HEADER)).groupBy("country").sum("tempo")
    plan = totals._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all(") == 1


def test_lines_with_and_without_quotes_split_alike(spark):
    texts = ["", ",", ",,", "a", "a,", ",a", "a,b,,", " a , b ", "a\nb,c", "ü,\U0001f600", '"a,b",c', '"a""b",', 'a"b,c', '"a', '"a"b,c', None]
    lines = spark.createDataFrame([(t,) for t in texts], "value string")
    got = {r["value"]: r["fields"] for r in lines.select("value", split_record(lines["value"])["fields"].alias("fields")).collect()}
    assert got == {t: None if t is None else brute.parse_line(t) for t in texts}
