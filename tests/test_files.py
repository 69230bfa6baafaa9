"""File readers and file-based profiles on small export files built here."""

from __future__ import annotations

import os

import pytest

from chartwise.plans import files
from tests.conftest import assert_same_rows

HEADER = "c0,c1,c2,c3,c4,c5,country,c7,c8,c9,duration,c11,c12,c13,energy,c15,loudness,c17,speechiness,c19,c20,c21,c22,tempo"
COLS = tuple(HEADER.split(","))

# Made-up export rows: a quoted comma, doubled quotes, a repeated header, a
# padded, an empty and a lower-case key, an exponent and a padded number.
GOLDEN = [
    HEADER,
    "r1,plain,,,,,US,,,,200000,,,,0.5,,-6,,0.25,,,,,120",
    'r2,"a, b",,,,,US,,,,100000,,,,0.75,,-4,,0.125,,,,,100',
    'r3,"say ""hi"", ok",,,,,IE,,,,180000,,,,0.25,,-8,,0.0625,,,,,90',
    HEADER,
    "r4,padded key,,,,, IE ,,,,220000,,,,0.75,,-2,,0.1875,,,,,130",
    "r5,no key,,,,,,,,,150000,,,,1,,-3,,0.5,,,,,140",
    "r6,lower case,,,,,ie,,,,2e5,,,, 0.5 ,,-5,,0.25,,,,,110",
]


def write(folder, name, lines, ending="\n"):
    with open(os.path.join(folder, name), "w", newline="") as f:
        f.write("".join(line + ending for line in lines))


def test_line_profile_of_golden_file(spark, workdir):
    write(workdir, "a.csv", GOLDEN)
    got = [tuple(r) for r in files.country_profile_text_files(spark, workdir).collect()]
    assert_same_rows(got, [
        ("", 150000.0, 1.0, -3.0, 0.5, 140.0),
        ("IE", 200000.0, 0.5, -5.0, 0.125, 110.0),
        ("US", 150000.0, 0.625, -5.0, 0.1875, 110.0),
        ("ie", 200000.0, 0.5, -5.0, 0.25, 110.0),
    ])


def test_line_numbers_across_many_splits(spark, workdir):
    a = [f"a{i:05d}" for i in range(3001)]
    b = [f"b{i:05d}" for i in range(9002)]
    write(workdir, "a.txt", a)
    write(workdir, "b.txt", b)
    prev = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = files.scan_export_lines(spark, workdir).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", prev)
    expected = {("a.txt", i + 1, v) for i, v in enumerate(a)} | {("b.txt", i + 1, v) for i, v in enumerate(b)}
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)


def test_shard_roundtrip_detects_changes(spark, workdir):
    lines = spark.createDataFrame([("f", i, f"v{i}") for i in range(1, 11)], "file_name string, line_no bigint, value string")
    from chartwise.plans.exports import shard_lines
    from chartwise.sources.sinks import write_shards

    shards, n = shard_lines(lines)
    out = os.path.join(workdir, "shards")
    write_shards(shards, out)
    assert sorted(d for d in os.listdir(out) if d.startswith("shard=")) == [
        "shard=1", "shard=2", "shard=3", "shard=4"]
    ok = files.shard_roundtrip(spark, lines, out).collect()[0]
    assert (ok.n_input, ok.n_read, ok.n_mismatch, ok.ok) == (10, 10, 0, True)
    changed = lines.withColumn("value", lines.value.substr(1, 1))
    bad = files.shard_roundtrip(spark, changed, out).collect()[0]
    assert bad.ok is False and bad.n_mismatch == 10


def test_union_lines_keeps_input_order_and_shards(spark, workdir):
    from chartwise.operators.ordering import union_lines, with_row_index
    from chartwise.operators.sharding import assign_shards

    # Made-up inputs: A and B each start with a header line, as two exports do.
    a = spark.createDataFrame([("x.csv", i + 1, v) for i, v in enumerate(["h", "a1", "a2", "a3", "a4"])],
                              "file_name string, line_no bigint, value string")
    b = spark.createDataFrame([("x.csv", i + 1, v) for i, v in enumerate(["h", "b1", "b2", "b3", "b4"])],
                              "file_name string, line_no bigint, value string")
    merged, n = with_row_index(union_lines(a, b), ["source", "file_name"])
    last = assign_shards(merged, n, 4, "last").orderBy("row_index").collect()
    assert [(r.shard, r.value) for r in last] == [
        (1, "h"), (1, "a1"), (2, "a2"), (2, "a3"), (3, "a4"), (3, "h"),
        (4, "b1"), (4, "b2"), (4, "b3"), (4, "b4")]
    drop = assign_shards(merged, n, 4, "drop").orderBy("row_index").collect()
    assert [(r.shard, r.value) for r in drop] == [
        (1, "h"), (1, "a1"), (2, "a2"), (2, "a3"), (3, "a4"), (3, "h"), (4, "b1"), (4, "b2")]
    for rows in (0, 3, 8):
        small = spark.createDataFrame([("f", i + 1, str(i)) for i in range(rows)],
                                      "file_name string, line_no bigint, value string")
        idx, n = with_row_index(small)
        shards = [r.shard for r in assign_shards(idx, n).orderBy("row_index").collect()]
        assert shards == ([4] * rows if rows < 4 else [1, 1, 2, 2, 3, 3, 4, 4])


def test_shards_present_from_count():
    from chartwise.operators.sharding import shards_present

    assert shards_present(10) == [1, 2, 3, 4]
    assert shards_present(3) == [4]
    assert shards_present(3, remainder="drop") == []
    assert shards_present(0) == []
