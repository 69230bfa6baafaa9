"""Base spans equal those of plain regular expressions; weak spans need the labelers' support."""

from __future__ import annotations

import re
import time

from pyspark.sql import functions as F

from chartwise.llm import personal_data as pd_

# The patterns as a reader would state them, with the test that each match must pass.
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Made up for the test; the card numbers are well-known examples that belong to nobody.
TEXTS = [
    None, "", "é漢🙂 a@b.c", "a@b.c_d@e.f", "x@y z@w.v. u.@v..w", "a@b@c.d.e-f@g.h", "..@-.-", "1.2.3.4.5.6.7.8 256.1.1.1 0255.00.0.1 1.2.3",
    "4111 1111 1111 1111, 4111-1111-1111-1112 4111  1111", "card 4111111111111111 4111111111111111", "+1 (743) 555-3824 +12 +1234567 +1.2.3.4.5.6.7.8.",
    "+1 555 555 55555555555555", "++1 (2) 34567890-", "5 5 5 5", "me+x%y@mail.example.com" * 40, "1" * 17 + "@" + "2.3",
]


def passes(kind, text):
    digits = re.sub("[^0-9]", "", text)
    if kind == "ip":
        return all(int(part) <= 255 for part in text.split("."))
    if kind == "card":
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return 16 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def spans(text):
    return [f"{k}:{m.start()}:{m.end()}" for k, p in PLAIN.items() for m in re.finditer(p, text or "") if passes(k, m[0])]


def test_base_spans_match_plain_patterns(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").withColumn("base", F.lit(1))
    found = pd_.detect(docs).select("doc_id", pd_.span_list("base").alias("base"), pd_.span_list("spans").alias("spans")).collect()
    assert {r["doc_id"]: r["base"] for r in found} == {i: ",".join(spans(text)) for i, text in enumerate(TEXTS)}
    assert all(r["spans"].startswith(r["base"]) for r in found)


def test_names_need_support(spark):
    texts = ["Signed by Maria Keller on Monday.", "Oneaea Oneaea Oneaea", "The Thatou Anner was there.", "mail to a@b.com"] * 20
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["spans"] for r in pd_.detect(docs).select("doc_id", pd_.span_list("spans").alias("spans")).collect()}
    assert [found[i] for i in range(4)] == ["name:10:22", "", "", "email:8:15"]


def test_names_with_titles_and_accents(spark):
    # Made-up people.
    texts = ["Where is Juan García now?", "We met Mr John Smith there.", "Contact Jean-Pierre Müller now", "A letter to José Ibáñez, sent",
             "Grand Hotel Astoria closed.", "her number 123-45-6789 is", "part 000-45-6789 is"] * 20
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: [s["value"] for s in r["spans"]] for r in pd_.detect(docs).collect()}
    assert [found[i] for i in range(5)] == [["Juan García"], ["John Smith"], ["Jean-Pierre Müller"], ["José Ibáñez"], []]


def test_classifier_learns_context_that_no_labeler_knows(spark):
    # Made-up people.  "Patient" is no cue word; known names after it teach that it precedes names.
    known = [f"text here patient {given} Keller{'abcdefgh'[i % 8]} slept" for i, given in enumerate(pd_.GIVEN_NAMES)] * 4
    places = [f"text here visit {a}{b} {b.title()}{a.lower()} again" for a in ("Bor", "Tul", "Gim", "Wes") for b in ("dan", "tor", "lin", "mek")] * 20
    docs = spark.createDataFrame(list(enumerate([*known, *places, "text here patient Zoltan Kellera slept"])), "doc_id long, text string")
    found = {r["doc_id"]: [s["value"] for s in r["spans"]] for r in pd_.detect(docs).collect()}
    assert all(found[i] for i in range(len(known)))
    assert not any(found[i] for i in range(len(known), len(known) + len(places)))


def test_estimates_recover_labeler_reliability():
    counts = [({"form": 1, "gazetteer": 1, "context": 1}, 400), ({"form": 1, "gazetteer": 0, "context": None}, 3000),
              ({"form": 1, "gazetteer": 1, "context": None}, 300), ({"form": 0, "gazetteer": 0, "context": 0}, 2000)]
    found = pd_.estimate_reliability(counts)
    assert found.hit["gazetteer"] > 0.8 > 0.1 > found.false_alarm["gazetteer"]
    assert found.posterior(counts[0][0]) > 0.9 > 0.1 > found.posterior(counts[3][0])


def test_long_runs_take_linear_time(spark):
    long = ["a" * 300_000, "1" * 300_000, "1." * 150_000, "a@" * 150_000, "+1" + " (" * 150_000, "a@b" + ".c" * 150_000]
    docs = spark.createDataFrame(list(enumerate(long)), "doc_id long, text string")
    start = time.time()
    found = pd_.detect(docs).select(F.size("base")).collect()
    assert len(found) == len(long) and time.time() - start < 60


def test_empty_table(spark):
    assert pd_.detect(spark.createDataFrame([], "doc_id long, text string")).count() == 0
