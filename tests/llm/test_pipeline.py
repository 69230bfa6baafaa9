"""The corpus pipeline: what each stage drops stays dropped, and the last one gives tokens."""

from __future__ import annotations

import corpus_pipeline
from chartwise.llm import quality
from chartwise.session import materialize


def test_stages_on_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    labels = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{sf0001}/labels.parquet").collect()}
    columns, seen = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = materialize(stage(spark, docs, sf0001), name.replace(" ", "-"))
        assert docs.columns == columns
        seen.append(docs.count())
        if stage is corpus_pipeline.keep_good:
            kept = {r["doc_id"] for r in docs.select("doc_id").collect()}
            known = {i for i, good in labels.items() if good}
            assert len(known & kept) >= 0.95 * len(known)
    assert seen[0] > seen[1] >= seen[2] >= seen[3] > 0.7 * seen[1]
    assert docs.select("text").distinct().count() == docs.count()
    mixed = materialize(corpus_pipeline.mix_sources(spark, docs, sf0001), "mixed")
    assert mixed.columns == columns and mixed.count() > docs.count()
    tokens = corpus_pipeline.encode(spark, mixed, sf0001)
    assert tokens.count() == mixed.count() and tokens.filter("n_tokens = 0").count() == 0


def test_stages_take_empty_tables(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf0001).count() == 0
    assert quality.ACCEPT_SCORE == 0.3


def test_stages_take_null_identifiers_texts_and_repeated_rows(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").limit(120)
    nameless = docs.limit(20).selectExpr("cast(null as bigint) doc_id", *docs.columns[1:])
    textless = docs.limit(3).selectExpr("doc_id + 1000000 doc_id", "cast(null as string) text", "lang", "source", "n_chars")
    docs = materialize(docs.unionByName(docs.limit(15)).unionByName(nameless).unionByName(textless), "odd-documents")
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, sf0001), name.replace(" ", "-"))
        if stage is corpus_pipeline.drop_copies:
            assert docs.count() == docs.select("text").distinct().count()
    assert docs.count() > 50 and docs.filter("n_tokens = 0").count() == 0
