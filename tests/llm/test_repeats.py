"""Removed bytes equal those of looking every window up in a table of all windows."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from chartwise.llm import repeats


def plain_cut(texts, window):
    data = [(text or "").encode() for text in texts]
    seen = Counter(d[i : i + window] for d in data for i in range(len(d) - window + 1))
    found = []
    for d in data:
        marked = bytearray(len(d))
        for i in range(len(d) - window + 1):
            if seen[d[i : i + window]] > 1:
                marked[i : i + window] = b"\x01" * window
        spans, begin = [], None
        for i, mark in enumerate([*marked, 0]):
            if mark and begin is None:
                begin = i
            elif not mark and begin is not None:
                spans.append((begin, i))
                begin = None
        found.append((spans or None, bytes(b for b, mark in zip(d, marked, strict=True) if not mark)))
    return found


def mixed_texts(seed, n, length):
    """Random texts that share passages of all lengths with each other and themselves."""
    draw = random.Random(seed)
    texts = ["".join(draw.choice("ab é.") for _ in range(length)) for _ in range(3)]
    for _ in range(n):
        parts = []
        for _ in range(draw.randrange(1, 6)):
            source = draw.choice(texts)
            start = draw.randrange(max(1, len(source)))
            parts.append(source[start : start + draw.randrange(length)])
            parts.append("".join(draw.choice("abcdefgh ") for _ in range(draw.choice([0, 1, 30, length]))))
        texts.append("".join(parts))
    return texts


@pytest.mark.parametrize(("window", "length"), [(40, 90), (32, 200), (150, 400)])
def test_cuts_equal_a_table_of_all_windows(spark, window, length):
    texts = [*mixed_texts(window, 40, length), None, "", "a" * 500, "ab" * 300, "x" * window]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, key int")
    rows = {r["doc_id"]: r for r in repeats.remove_repeats(docs.repartition(5), window).collect()}
    got = [(r["spans"] and [tuple(s) for s in r["spans"]], bytes(r["kept"])) for r in map(rows.get, range(len(texts)))]
    assert got == plain_cut(texts, window)


def test_repeated_rows_and_empty_tables(spark):
    text = "".join(random.Random(1).choices("abcdef", k=100))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text[:50]), (2, text[::-1])], "doc_id long, text string")
    kept = sorted((r["doc_id"] or 0, len(r["kept"])) for r in repeats.remove_repeats(docs, 40).collect())
    assert kept == [(0, 0), (1, 0), (1, 0), (2, 100)]
    assert repeats.remove_repeats(docs.limit(0), 40).count() == 0
    with pytest.raises(ValueError, match="window"):
        repeats.remove_repeats(docs, 8)
