"""The line splitter and the number rule on many random strings, checked in
one Spark job each against the plain-Python statements of the rules."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from chartwise.functions.numbers import is_number, parse_number
from chartwise.functions.records import split_record
from chartwise.functions.text import trim_control
from tests import brute

# Made-up text pieces: separators, quotes, spaces, CR, tab, accents, emoji.
LINE_PIECES = ["a", "b", ",", '"', '""', " ", "\r", "\t", "é", "💔", "1.5", "x,y"]
NUMBER_PIECES = ["1", "0", ".", "5", "e", "E", "-", "+", "d", "f", "NaN", "Infinity", " ", "\t", '"', "x", "_", "\x00"]


def _strings(pieces, n, seed, max_len):
    rnd = random.Random(seed)
    return ["".join(rnd.choice(pieces) for _ in range(rnd.randint(0, max_len))) for _ in range(n)]


def test_split_matches_plain_parser(spark):
    lines = _strings(LINE_PIECES, 3000, 11, 12) + ["", ",", '"', '""', '"a"', '"a"b', 'a"b', '",",']
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, v string")
    rec = split_record(F.col("v"))
    got = {r.i: (r.fields, r.ok) for r in df.select("i", rec["fields"].alias("fields"), rec["ok"].alias("ok")).collect()}
    for i, s in enumerate(lines):
        want = brute.parse_line(s)
        assert got[i] == (want, want is not None), repr(s)


def test_number_rule_matches_plain_rule(spark):
    texts = _strings(NUMBER_PIECES, 4000, 12, 6) + ["1e400", "-1e400", "+NaN", "-Infinity", "1.5D", "0x1p3", "1,5"]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(texts)], "i int, v string")
    v = F.col("v")
    rows = df.select(
        "i", is_number(v).alias("a"), parse_number(v).alias("b"),
        is_number(v, strip_quotes=True).alias("c"), parse_number(v, strip_quotes=True).alias("d"),
        trim_control(v).alias("t"),
    ).collect()
    for r in rows:
        s = texts[r.i]
        assert r.t == brute.trim(s), repr(s)
        for flag, val, strip in ((r.a, r.b, False), (r.c, r.d, True)):
            assert flag == brute.is_number(s, strip), repr(s)
            want = brute.number(s, strip)
            if want is None:
                assert val is None, repr(s)
            elif math.isnan(want):
                assert math.isnan(val), repr(s)
            else:
                assert val == want, repr(s)
