"""Find personal data in texts by weak supervision.

Patterns propose spans.  Three labelers - the span's form, a gazetteer and the words
before it - each vote for, against or not at all.  Expectation-maximisation over the
counts of vote patterns estimates how reliable each labeler is.  Its posteriors train
the classifier that decides which spans are personal data; it sees the votes, the words
of the span and the words before it.  E-mail addresses, IP
addresses, card numbers and phone numbers that are valid in themselves always stay.

All work on texts and spans is done by Spark's own functions.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import exp, log

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwise.llm.tables import id_and_text, read_table
from chartwise.session import materialize

# The patterns never back up and start only where a match can start, so a long run of
# letters or digits takes linear time.  \G lets a match begin where the last one ended.
LOCAL = "A-Za-z0-9._%+-"
HOST = "[A-Za-z0-9-]"
BASE_PATTERNS = {
    "email": rf"(?:\G|(?<![{LOCAL}]))[{LOCAL}]++@{HOST}++(?:\.{HOST}++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}+",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Words that stand before a name and are no part of it.
TITLES = "Mr Mrs Ms Dr Prof Herr Frau Madame Monsieur Señor Señora Senor Senora Contact Call Dear Name Author Signed By From".split()
NAME_WORD = r"\p{Lu}\p{Ll}{1,14}(?:-\p{Lu}\p{Ll}{1,14})?"
# Weaker forms, which need the labelers' support.
EXTRA_PATTERNS = {
    "name": rf"(?<!\p{{L}})(?!(?:{'|'.join(TITLES)})(?!\p{{L}})){NAME_WORD}(?: {NAME_WORD}){{1,2}}(?!\p{{L}})",
    "national_id": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
}
# A text without this character holds no such span and is not searched.
NEEDS = {"email": "@", "ip": ".", "phone": "+", "national_id": "-"}
BYTE_IN_DECIMAL = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

# Common given names in English, German, Spanish and French.
GIVEN_NAMES = """
Adam Alain Alan Alejandro Alice Amelie Ana Andrea Andrew Angela Anna Anne Antoine Antonio Barbara Benjamin Bernd
Brian Camille Carlos Carmen Carol Catherine Charles Charlotte Chloe Christian Christine Claire Claudia Daniel David
Diego Dieter Donald Dorothy Edward Elena Elizabeth Emily Emma Eric Eva Felix Fernando Francisco Frank Fritz Gary
George Gerhard Hans Heike Helen Helga Hugo Ines Isabel Jack Jacques James Jane Javier Jean Jennifer Jessica Joan
John Jorge Jose Joseph Juan Julia Julie Juergen Karen Karin Karl Katrin Kevin Klaus Laura Lea Linda Lisa Louis Lucas
Lucia Luis Manfred Manuel Margaret Maria Marie Mark Marta Martin Mary Matthew Michael Miguel Monika Nancy Nicolas
Nicole Oliver Pablo Patricia Patrick Paul Pedro Peter Petra Philippe Pierre Pilar Rafael Ralf Richard Robert Rosa
Ruth Sabine Samuel Sandra Sarah Sergio Sofia Sophie Stefan Steven Susan Theresa Thomas Timothy Ursula Uwe Victor
Walter William Wolfgang Yves
""".split()
TOP_DOMAINS = "com org net edu gov info io de fr es uk eu us".split()
CUES = (
    r"(?i)\b(?:name|named|mr|mrs|ms|dr|herr|frau|madame|monsieur|senor|senora|contact|call|phone|tel|mail|e-mail|"
    r"email|card|visa|address|server|ssn|id|signed|author|by)\b[^\p{L}]*$"
)
LABELERS = ("form", "gazetteer", "context")
# National numbers are not issued with these groups.
UNISSUED = "^(?:000|666|9)|-00-|-0000$"
# Words are features by their hash, in this many places.
WORD_FEATURES = 4096
# About how many spans the classifier learns from, drawn evenly from those of all documents.
TRAINING_SPANS = 50_000
# How many characters before a span the context labeler reads.
CONTEXT_CHARS = 40


SPANS = "array<struct<kind:string,start:int,end:int,value:string,before:string>>"
# Spans are listed in runs of this many, since a growing array is copied at every step.
RUN_SPANS = 256


def _matches(text: str, kind: str, pattern: str) -> Column:
    """All leftmost non-overlapping matches; null for a text that cannot hold any."""
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return F.when(F.contains(F.col(text), F.lit(NEEDS[kind])), hits) if kind in NEEDS else hits


def _pieces(text: str, hits: str, pattern: str) -> Column:
    """Every match with the piece of text before it.  Only texts with a match are split;
    the piece after the last match has no match of its own."""
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.col(hits).alias("hit"))
    return F.when(F.size(hits) > 0, F.filter(pieces, lambda piece: piece["hit"].isNotNull()))


def _spans(kind: str, pieces: str) -> Column:
    """Array of (kind, start, end, value, before).

    Positions count characters and end is exclusive.  They follow from the lengths of
    the matches and of the pieces between them, summed from the left."""

    def add(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.length(piece["hit"])
        span = F.struct(
            F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), piece["hit"].alias("value"),
            F.right(piece["gap"], F.lit(CONTEXT_CHARS)).alias("before"),
        )
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    def add_run(state: Column, run: Column) -> Column:
        part = F.slice(pieces, run * RUN_SPANS + 1, F.lit(RUN_SPANS))
        begin = F.struct(state["last"]["at"].alias("at"), none.alias("spans"))
        return F.struct(
            F.aggregate(part, begin, add).alias("last"), F.concat(state["done"], F.array(state["last"]["spans"])).alias("done")
        )

    none = F.expr(f"cast(array() as {SPANS})")
    runs = F.sequence(F.lit(0), F.floor((F.size(pieces) - 1) / RUN_SPANS).cast("int"))
    start = F.struct(
        F.struct(F.lit(0).alias("at"), none.alias("spans")).alias("last"), F.expr(f"cast(array() as array<{SPANS}>)").alias("done")
    )
    found = F.aggregate(runs, start, add_run, lambda state: F.flatten(F.concat(state["done"], F.array(state["last"]["spans"]))))
    return F.when(F.size(pieces) > 0, found).otherwise(none)


def is_valid(span: Column) -> Column:
    """Whether a match of a base pattern passes that kind's own test."""
    digits = F.regexp_replace(span["value"], "[^0-9]", "")
    return (
        F.when(span["kind"] == "ip", span["value"].rlike(rf"^{BYTE_IN_DECIMAL}(?:\.{BYTE_IN_DECIMAL}){{3}}$"))
        .when(span["kind"] == "card", F.length(digits).between(16, 19) & F.call_function("luhn_check", digits))
        .when(span["kind"] == "phone", F.length(digits).between(8, 15))
        .otherwise(F.lit(True))
    )


def propose_spans(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id_col, base, extra): the valid base spans and the weaker ones, by kind, then start."""
    rows = id_and_text(docs, id_col, text_col)
    patterns = BASE_PATTERNS | EXTRA_PATTERNS
    # One projection per step, so that no search runs twice.
    rows = rows.select(id_col, text_col, *(_matches(text_col, kind, p).alias(f"_{kind}") for kind, p in patterns.items()))
    rows = rows.select(id_col, *(_pieces(text_col, f"_{kind}", p).alias(f"_{kind}") for kind, p in patterns.items()))
    rows = rows.select(id_col, *(_spans(kind, f"_{kind}").alias(f"_{kind}") for kind in patterns))
    return rows.select(
        id_col,
        F.concat(*(F.filter(f"_{kind}", is_valid) for kind in BASE_PATTERNS)).alias("base"),
        F.concat(*(F.col(f"_{kind}") for kind in EXTRA_PATTERNS)).alias("extra"),
    )


def cast_votes(span: Column, given_names: list[str] = GIVEN_NAMES) -> Column:
    """Votes of form, gazetteer and context: 1 for, 0 against, null for none."""
    kind, value = span["kind"], span["value"]
    words = F.split(value, "[ -]")
    given = F.translate(words[0], "áéíóúüñèëïçÁÉÓ", "aeiouuneeicAEO")
    form = (
        F.when(kind == "name", (F.array_distinct(words) == words).cast("int"))
        .when(kind == "national_id", (~value.rlike(UNISSUED)).cast("int"))
        .otherwise(1)
    )
    gazetteer = (
        F.when(kind == "name", (words[0].isin(given_names) | given.isin(given_names)).cast("int"))
        .when(kind == "email", F.substring_index(value, ".", -1).isin(TOP_DOMAINS).cast("int"))
        # Card numbers of the large issuers begin with 3 to 6.
        .when(kind == "card", value.substr(1, 1).isin("3", "4", "5", "6").cast("int"))
    )
    context = F.when(span["before"].rlike(CUES), 1).when(span["before"].rlike(r"(?:^|[.!?\n])\s*$"), 0)
    return F.struct(form.alias("form"), gazetteer.alias("gazetteer"), context.alias("context"))


@dataclass(frozen=True)
class Reliability:
    """What expectation-maximisation found: the share of personal spans, and for each
    labeler how often it votes for personal (hit) and for other spans (false_alarm)."""

    share: float
    hit: dict[str, float]
    false_alarm: dict[str, float]

    def evidence(self, labeler: str) -> tuple[float, float]:
        """What a labeler's vote against and for adds to the log odds."""
        yes, no = self.hit[labeler], self.false_alarm[labeler]
        return log((1 - yes) / (1 - no)), log(yes / no)

    def posterior(self, votes: dict[str, int | None]) -> float:
        odds = log(self.share / (1 - self.share))
        odds += sum(self.evidence(labeler)[vote] for labeler, vote in votes.items() if vote is not None)
        return 1 / (1 + exp(-max(-30.0, min(30.0, odds))))

    def posterior_column(self, votes: Column) -> Column:
        """The same for a column of votes."""
        odds = F.lit(log(self.share / (1 - self.share)))
        for labeler in LABELERS:
            against, in_favour = self.evidence(labeler)
            odds = odds + F.when(votes[labeler] == 1, in_favour).when(votes[labeler] == 0, against).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))


def estimate_reliability(patterns: list[tuple[dict[str, int | None], int]], rounds: int = 50) -> Reliability:
    """Expectation-maximisation over vote patterns and their counts.

    There are at most 27 patterns, whatever the corpus.  The starting reliabilities
    also act as one in ten of the observations, so that the two classes keep their
    meaning where nearly all spans belong to one."""
    start = Reliability(0.2, dict.fromkeys(LABELERS, 0.8), {"form": 0.5, "gazetteer": 0.02, "context": 0.1})
    prior = 1 + 0.1 * sum(n for _, n in patterns)
    found = start
    for _ in range(rounds):
        weighed = [(votes, n, found.posterior(votes)) for votes, n in patterns]
        rates = {}
        for name, before, of in (("hit", start.hit, lambda p: p), ("false_alarm", start.false_alarm, lambda p: 1 - p)):
            rates[name] = {
                labeler: (prior * before[labeler] + sum(n * of(p) for v, n, p in weighed if v[labeler] == 1))
                / (prior + sum(n * of(p) for v, n, p in weighed if v[labeler] is not None))
                for labeler in LABELERS
            }
        total = prior + sum(n for _, n in patterns)
        found = Reliability((prior * start.share + sum(n * p for _, n, p in weighed)) / total, **rates)
    return found


def _features(span: Column, votes: Column) -> Column:
    """The places of a span's features: its votes, then its words and the two words before it.

    Digits count as 0, so numbers are known by their shape."""
    cast = F.filter(F.array(*(votes[name] + 2 * i for i, name in enumerate(LABELERS))), lambda place: place.isNotNull())
    value = F.lower(F.translate(span["value"], "123456789", "000000000"))
    before = F.lower(span["before"])
    words = F.array(
        span["kind"],
        F.concat(F.lit("first "), F.substring_index(value, " ", 1)),
        F.concat(F.lit("last "), F.substring_index(value, " ", -1)),
        F.concat(F.lit("ending "), F.right(value, F.lit(3))),
        F.concat(F.lit("before "), F.regexp_extract(before, r"(\p{L}+)[^\p{L}]*$", 1)),
        F.concat(F.lit("earlier "), F.regexp_extract(before, r"(\p{L}+)[^\p{L}]+\p{L}+[^\p{L}]*$", 1)),
    )
    hashed = F.transform(words, lambda word: (F.pmod(F.xxhash64(word), F.lit(WORD_FEATURES)) + 2 * len(LABELERS)).cast("int"))
    return F.array_distinct(F.concat(cast, hashed))


def train_classifier(proposed: DataFrame, given_names: list[str] = GIVEN_NAMES) -> list[float]:
    """Weights of the span classifier, the intercept last, learned without any label.

    The labelers' reliabilities rest on the votes on every span of every document.  The
    classifier is a logistic regression on about TRAINING_SPANS of the spans; each counts
    as personal by its posterior and as other by the rest."""
    spans = proposed.select(F.explode(F.concat("base", "extra")).alias("span"))
    spans = spans.select("span", cast_votes(F.col("span"), given_names).alias("votes"))
    patterns = [(row["votes"].asDict(), row["count"]) for row in spans.groupBy("votes").count().collect()]
    size = 2 * len(LABELERS) + WORD_FEATURES
    if not patterns:
        return [0.0] * (size + 1)
    share = min(1.0, TRAINING_SPANS / sum(n for _, n in patterns))
    drawn = spans.filter(F.rand(seed=11) < share) if share < 1 else spans
    features = _features(F.col("span"), F.col("votes")).cast("array<string>").alias("places")
    posterior = estimate_reliability(patterns).posterior_column(F.col("votes")).alias("posterior")
    table = materialize(drawn.select(features, posterior), "training-spans")
    outcomes = F.array(F.struct(F.lit(1.0).alias("label"), F.col("posterior").alias("weight")),
                       F.struct(F.lit(0.0).alias("label"), (1 - F.col("posterior")).alias("weight")))
    vectors = CountVectorizerModel.from_vocabulary([str(i) for i in range(size)], inputCol="places", outputCol="features")
    learner = LogisticRegression(weightCol="weight", regParam=1e-4, standardization=False, maxIter=30)
    model = learner.fit(vectors.transform(table.select("places", F.inline(outcomes))))
    return [*map(float, model.coefficients.toArray()), float(model.intercept)]


def detect(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", given_names: list[str] = GIVEN_NAMES) -> DataFrame:
    """Personal data in every whole text: (id_col, base, spans), arrays of
    (kind, start, end, value, before) ordered by kind, then start.

    base holds the valid e-mail and IP addresses, card and phone numbers; spans also
    holds the names and national numbers that the classifier accepts.  given_names is
    the gazetteer of first names.  A null or empty text has none; repeated rows are each
    searched; other columns are left out."""
    proposed = materialize(propose_spans(docs, id_col, text_col), "proposed-spans")
    *weights, intercept = train_classifier(proposed, given_names)
    # One constant array, not thousands of expressions.
    table = F.split(F.lit(" ".join(map(repr, weights))), " ").cast("array<double>")

    def accepted(span: Column) -> Column:
        places = _features(span, cast_votes(span, given_names))
        return F.aggregate(places, F.lit(intercept), lambda score, place: score + F.get(table, place)) > 0

    return proposed.select(id_col, "base", F.concat("base", F.filter("extra", accepted)).alias("spans"))


def span_list(spans: str) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds personal data, with counts by kind."""
    found = detect(read_table(spark, tables_dir, "documents"))
    counts = (F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in BASE_PATTERNS)
    return found.select("doc_id", *counts, F.sha2(span_list("base"), 256).alias("base_sha256"), span_list("spans").alias("spans"))
