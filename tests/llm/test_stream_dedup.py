"""One copy of each text stays, whatever the batches, and a shared digest is not enough."""

from __future__ import annotations

import re
from collections import defaultdict

import duckdb
from pyspark.sql import functions as F

from chartwise.llm import stream_dedup

ROWS = [
    (5, "a  b"), (3, "a\tb"), (9, "a b"), (4, "a b "), (7, None), (6, ""), (None, "a b"), (8, "c"), (10, "long " * 5000),
    (11, "long\n" * 5000), (None, "only"), (12, "\x0b"), (2, " "), (1, "a b"),
]


def expected(rows):
    groups = defaultdict(list)
    for i, text in rows:
        groups[re.sub("[\x20\x09-\x0d]+", " ", text or "")].append(i)
    found = {}
    for ids in groups.values():
        keep = min((i for i in ids if i is not None), default=None)
        found |= {i: (keep, len(ids), i == keep) for i in ids if i is not None}
    return found


def marks(found):
    return {r["row"]["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in found.collect() if r["row"]["doc_id"] is not None}


def test_smallest_identifier_stays(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string").withColumn("digest", F.lit("own column"))
    assert marks(stream_dedup.mark_copies(docs.repartition(5))) == expected(ROWS)
    kept = stream_dedup.drop_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len({t for t in map(lambda r: re.sub(r"[ \t-\r]+", " ", r[1] or ""), ROWS)})


def test_state_carries_over_batches(spark):
    docs = spark.createDataFrame(ROWS * 3, "doc_id long, text string").repartition(6)
    found = stream_dedup.mark_copies(docs, files_per_batch=2)
    sizes = {i: (keep, 3 * n) for i, (keep, n, _) in expected(ROWS).items()}
    assert {i: mark[:2] for i, mark in marks(found).items()} == sizes
    # Of rows that repeat the identifier that stays, one stays.
    assert found.filter("kept").count() == found.select("digest").distinct().count()


def test_texts_that_only_share_a_digest_stay_apart(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string")
    found = stream_dedup.mark_copies(docs, digest=lambda text: (F.length(text) % 3).cast("string"))
    assert marks(found) == expected(ROWS)


def test_documents_match_reference_sql(spark, odd):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{odd}/documents.parquet')")
    want = con.execute(stream_dedup.DOCUMENT_COPIES_SQL).fetchall()
    assert sorted(tuple(r) for r in stream_dedup.document_copies(spark, odd).collect()) == sorted(want)


def test_empty_table(spark):
    assert stream_dedup.mark_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_later_deliveries_meet_earlier_texts(spark, workdir):
    def deliver(name, rows):
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        found = stream_dedup.mark_copies(docs, memory=f"{workdir}/memory", delivery=name)
        return sorted((r["row"]["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in found.collect())

    first = [(5, 5, 2, True), (6, 5, 2, False), (7, 7, 1, True)]
    assert deliver("2024-01", [(5, "a b"), (6, "a  b"), (7, "c")]) == first
    # A smaller identifier does not replace a document that an earlier delivery kept.
    second = [(1, 5, 3, False), (2, 2, 2, True), (3, 2, 2, False)]
    assert deliver("2024-02", [(1, "a\tb"), (2, "new"), (3, "new")]) == second
    # Repeating a delivery changes nothing.
    assert deliver("2024-02", [(1, "a\tb"), (2, "new"), (3, "new")]) == second
