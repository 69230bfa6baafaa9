"""Plain-Python statements of the record and line rules, used as test oracles."""

from __future__ import annotations

import math
import re
from fractions import Fraction

CTL = "".join(chr(i) for i in range(0x21))
NUMBER = re.compile(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?[dDfF]?|[+-]?(NaN|Infinity)", re.ASCII)
MEASURE_FIELDS = (10, 14, 16, 18, 23)
MEASURE_COLUMNS = ("duration_ms", "energy", "loudness", "speechiness", "tempo")


def trim(s):
    return None if s is None else s.strip(CTL)


def is_number(s, strip_quotes=False):
    if s is None:
        return False
    if strip_quotes:
        s = s.replace('"', "")
    return NUMBER.fullmatch(trim(s)) is not None


def number(s, strip_quotes=False):
    if not is_number(s, strip_quotes):
        return None
    t = trim(s.replace('"', "") if strip_quotes else s)
    if t.endswith(("d", "D", "f", "F")):
        t = t[:-1]
    return float(t)


def parse_line(s):
    """Fields of one CSV record, or None when a quote is left open or a
    closing quote is followed by something other than a comma."""
    fields, i, n = [], 0, len(s)
    while True:
        if i < n and s[i] == '"':
            j, buf = i + 1, []
            while True:
                k = s.find('"', j)
                if k < 0:
                    return None
                if k + 1 < n and s[k + 1] == '"':
                    buf.append(s[j:k] + '"')
                    j = k + 2
                    continue
                buf.append(s[j:k])
                i = k + 1
                break
            fields.append("".join(buf))
            if i == n:
                return fields
            if s[i] != ",":
                return None
            i += 1
        else:
            k = s.find(",", i)
            if k < 0:
                fields.append(s[i:])
                return fields
            fields.append(s[i:k])
            i = k + 1


def drop_cr(s):
    return s[:-1] if s.endswith("\r") else s


def classify(value, header):
    """(reason or None, is_header, key, measures)."""
    if header is not None and trim(value) == trim(header):
        return None, True, None, None
    f = parse_line(drop_cr(value))
    if f is None:
        return "open_quote", False, None, None
    if len(f) < 24:
        return "few_fields", False, None, None
    if not all(is_number(f[p], True) for p in MEASURE_FIELDS):
        return "bad_number", False, None, None
    return None, False, (trim(f[6]), trim(f[7])), [number(f[p], True) for p in MEASURE_FIELDS]


def means(groups):
    """{key: [rows of 5 floats]} -> {key: 5 means} (plain float sums)."""
    out = {}
    for k, rows in groups.items():
        out[k] = [math.fsum(r[i] for r in rows) / len(rows) if not any(math.isnan(r[i]) for r in rows)
                  else float("nan") for i in range(5)]
    return out


def exact_mean(values):
    if any(math.isnan(v) for v in values):
        return float("nan")
    pos, neg = any(v == math.inf for v in values), any(v == -math.inf for v in values)
    if pos and neg:
        return float("nan")
    if pos:
        return math.inf
    if neg:
        return -math.inf
    return float(sum(Fraction(v) for v in values) / len(values))
