"""Shared runs of lines are removed wherever they stand; everything else stays."""

from __future__ import annotations

import random

from chartwise.llm import line_chunks


def plain_removal(rows, longest=30):
    """Go through the documents in order and remove every run of two lines or more, up
    to the longest, that stands earlier and does not overlap that occurrence."""
    seen, found = {}, {}
    for i, text in sorted(rows):
        lines = (text or "").split("\n")
        gone = set()
        for first in range(len(lines)):
            for end in range(first + 2, min(len(lines), first + longest) + 1):
                run = tuple(lines[first:end])
                if not run[0].strip() and not run[1].strip() or not run[-1].strip() and not run[-2].strip():
                    continue
                home, place = seen.setdefault(run, (i, first))
                if home != i or first >= place + len(run):
                    gone.update(range(first, end))
        found[i] = (len(lines), len(gone), "\n".join(line for k, line in enumerate(lines) if k not in gone))
    return found


def documents(seed):
    draw = random.Random(seed)
    shared = [[f"shared {k} {i}" for i in range(draw.randrange(2, 30))] for k in range(4)]
    shared.append(["top", "", "", "", "", "end"])
    rows = []
    for i in range(120):
        own = [f"own {draw.random()}" for _ in range(draw.randrange(0, 12))]
        at = draw.randrange(len(own) + 1)
        rows.append((i, "\n".join(own[:at] + draw.choice([[], *shared]) + own[at:])))
    return [*rows, (500, None), (501, ""), (502, "\n" * 40), (503, "\n" * 40), (504, "one\n\ntwo\n"), (505, rows[3][1]), (506, "a\na\na\na\na")]


def test_equals_reading_documents_in_order(spark):
    rows = documents(1)
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, key int").repartition(7)
    got = {r["doc_id"]: (r["n_lines"], r["n_removed"], r["text"]) for r in line_chunks.remove_repeated_chunks(docs).collect()}
    assert got == plain_removal(rows)
    assert sum(n for _, n, _ in got.values()) > 200


def test_every_planted_run_is_removed(spark):
    rows, own = [], {}
    for n in range(2, 11):
        for k in range(20):
            run = [f"run {n} {k} {i}" for i in range(n)]
            for copy in range(2):
                i = len(rows)
                before, after = [f"before {i} {j}" for j in range(k % 5)], [f"after {i} {j}" for j in range(3)]
                own[i] = "\n".join(before + (run if copy == 0 else []) + after)
                rows.append((i, "\n".join(before + run + after)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r["doc_id"]: r["text"] for r in line_chunks.remove_repeated_chunks(docs).collect()} == own


def test_chunks_do_not_depend_on_what_stands_before():
    run = [b"line %d" % i for i in range(60)]
    found = []
    for before in ([], [b"x"], [b"x", b"y", b"z"]):
        lines = [*before, *run]
        found.append({tuple(lines[first : first + n]) for first, n in line_chunks.line_chunks(lines)})
    assert found[0] == found[0] & found[1] & found[2] and len(found[0]) == 59


def test_repeated_rows_and_empty_tables(spark):
    text = "\n".join(f"l{i}" for i in range(20))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text)], "doc_id long, text string")
    got = sorted((r["doc_id"] or 0, r["n_removed"]) for r in line_chunks.remove_repeated_chunks(docs).collect())
    assert got == [(0, 20), (1, 0), (1, 0)]
    assert line_chunks.remove_repeated_chunks(docs.limit(0)).count() == 0
