"""The model's slopes are right, it learns from whole-document labels, and it scores every text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from chartwise.llm import quality


def test_gradients_match_differences():
    draw = np.random.default_rng(0)
    counts = np.array([1, 3, 2])
    features, labels = draw.normal(size=(6, quality.N_FEATURES)), np.array([1.0, 0.0, 1.0])
    model = quality.AttentionModel.start(features, hidden=4, gates=3)

    def loss():
        score, _ = model.forward(features, counts)
        return -np.mean(labels * np.log(score) + (1 - labels) * np.log(1 - score))

    for name, slope in model.gradients(features, counts, labels).items():
        weight = model.weights[name]
        place = np.unravel_index(int(np.argmax(np.abs(slope))), np.shape(slope)) if np.shape(slope) else ()
        step = np.zeros(np.shape(weight))
        step[place] = 1e-5
        model.weights[name] = weight + step
        above = loss()
        model.weights[name] = weight - step
        below = loss()
        model.weights[name] = weight
        assert (above - below) / 2e-5 == pytest.approx(float(np.asarray(slope)[place]), rel=1e-3, abs=1e-8)


def test_passages_cover_whole_texts():
    texts = pa.array(["", None, "one two", "ab " * 5000, "é" * 2000])
    features, counts = quality.encode_passages(texts)
    assert counts.tolist() == [1, 1, 1, 10, 3] and len(features) == 16
    alone = [quality.encode_passages(texts.slice(i, 1))[0] for i in range(len(texts))]
    assert np.allclose(features, np.concatenate(alone))


def test_words_are_told_apart():
    texts = pa.array(["on on on", "no no no", "no  no no"])
    features, _ = quality.encode_passages(texts)
    words = features[:, quality.N_FORM :]
    assert words.sum(1).tolist() == [1, 1, 1] and (words[1] == words[2]).all() and (words[0] != words[1]).any()


def test_order_of_words_decides_what_form_cannot(spark):
    # Made up for the test: both kinds have the same letters and word lengths.
    rows = [(i, ("on tar dog " if i % 2 else "no rat god ") * (3 + i % 7), i % 2) for i in range(300)]
    docs = spark.createDataFrame([r[:2] for r in rows] * 2, "doc_id long, text string")
    model = quality.train_model(docs, spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, quality int"))
    scored = docs.withColumn("score", quality.quality_score(model)).filter(quality.is_held_out()).collect()
    assert len(scored) > 60 and all((r["score"] >= 0.5) == (r["doc_id"] % 2 == 1) for r in scored)


def test_one_bad_passage_kind_is_learned(spark):
    # Made up for the test: good documents are plain words, bad ones hold a stretch of marks.
    good, bad = "plain words of a calm text. " * 90, "plain words of a calm text. " * 60 + "$$$ %%% ### " * 60
    rows = [(i, (good if i % 2 else bad)[i % 13 :], i % 2) for i in range(400)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(1000, None), (1001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows] + [(None, 1), (3, None)], "doc_id long, quality int")
    model = quality.train_model(docs, labels)
    scored = docs.withColumn("score", quality.quality_score(model)).withColumn("held", quality.is_held_out()).collect()
    assert all(0 <= r["score"] <= 1 for r in scored)
    held = [r for r in scored if r["held"] and r["doc_id"] < 400]
    assert len(held) > 40 and all((r["score"] >= 0.5) == (r["doc_id"] % 2 == 1) for r in held)
    # Labels of the held-out fifth change nothing.
    flipped = labels.withColumn("quality", F.when(quality.is_held_out(), 1 - F.col("quality")).otherwise(F.col("quality")))
    again = quality.train_model(docs, flipped)
    assert all(np.array_equal(model.weights[k], again.weights[k]) for k in model.weights)


def test_without_labels_every_text_stays(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.keep_good_documents(docs, labels).count() == 2
    assert quality.keep_good_documents(docs.limit(0), labels).count() == 0


def test_held_out_accuracy(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", "quality").dropna()
    scored = quality.document_quality(spark, sf001).filter("held_out").join(labels, "doc_id")
    right = scored.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")), F.count("*")).first()
    assert right[1] > 50 and right[0] >= 0.99
