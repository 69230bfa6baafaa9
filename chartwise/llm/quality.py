"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages and only the document has a label.  Each passage is
encoded by itself; a gated attention decides how much each passage counts, and the
weighted passage representation gives the document's score.  The model is trained on
a bounded sample of labelled documents and applied to every whole text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwise.llm.tables import read_table

PASSAGE_BYTES = 1500
# Labelled documents used for training at most, chosen by a hash of their identifier.
TRAIN_DOCUMENTS = 8000
# Texts are encoded in runs of about this size.
ENCODE_BYTES = 4_000_000
# Documents with a lower score are of no use for training.
ACCEPT_SCORE = 0.3

# Bytes are counted by class: each small letter, then capitals, digits, white space,
# parts of longer characters, and single marks or groups of them.
_GROUPS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n\r\t\x0b\x0c", bytes(range(128, 256)),
           b".", b",", b"!?", b"|", b"#$%&*", b"-_/\\", b"\"'`", b"()[]{}<>", b":;=+@~^"]
N_CLASSES = 26 + len(_GROUPS) + 1
CLASS_OF = np.full(256, N_CLASSES - 1, np.int64)
CLASS_OF[97:123] = np.arange(26)
for _place, _group in enumerate(_GROUPS, 26):
    CLASS_OF[list(_group)] = _place
_WORD_SUMS = np.random.default_rng(7).integers(1, 2**40, 256)
_WORD_SUMS[:33] = 0
# Words are told apart by their bytes and the order of these, and counted in this many places.
WORD_PLACES = 256
N_FORM = N_CLASSES + 4
N_FEATURES = N_FORM + WORD_PLACES


def encode_passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage, and how many passages each text has.

    A text is cut into equal passages of at most PASSAGE_BYTES; an empty or null text
    is one empty passage.  A passage is described by the words it holds, each counted at
    the place that its hash names, by its shares of byte classes, its words per byte and
    how often a word repeats one of the three before it."""
    texts = texts.fill_null("").cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8)[bounds[0] : bounds[-1]] if buffer else np.empty(0, np.uint8)
    sizes, first = np.diff(bounds), bounds[:-1] - bounds[0]
    counts = np.maximum(1, -(-sizes // PASSAGE_BYTES))
    text_of = np.repeat(np.arange(len(sizes)), counts)
    place = np.arange(len(text_of)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = first[text_of] + sizes[text_of] * place // counts[text_of]
    lengths = np.diff(np.append(starts, len(data)))
    passage_of = np.repeat(np.arange(len(starts)), lengths)
    n = len(starts)
    features = np.zeros((n, N_FEATURES), np.float32)
    shares = np.bincount(passage_of * N_CLASSES + CLASS_OF[data], minlength=n * N_CLASSES)
    features[:, :N_CLASSES] = shares.reshape(n, N_CLASSES) / np.maximum(lengths, 1)[:, None]
    visible = data > 32
    begins = visible.copy()
    begins[1:] &= ~visible[:-1]
    # A text's first word is its own, whatever text stands before it in the batch.
    heads = first[sizes > 0]
    begins[heads] = visible[heads]
    words = np.flatnonzero(begins)
    if len(words):
        # Each byte counts together with the one before it, so "on" and "no" differ.
        codes = _WORD_SUMS[data]
        codes[1:] += np.where(visible[1:] & ~begins[1:], codes[1:] * (_WORD_SUMS[data[:-1]] >> 20), 0)
        sums, home = np.add.reduceat(codes, words), passage_of[words]
        n_words = np.bincount(home, minlength=n)
        held = np.bincount(home * WORD_PLACES + (sums ^ (sums >> 29)) % WORD_PLACES, minlength=n * WORD_PLACES)
        # Square roots keep a word that fills a passage from hiding all others.
        features[:, N_FORM:] = np.sqrt(held.reshape(n, WORD_PLACES) / np.maximum(n_words, 1)[:, None])
        features[:, N_CLASSES] = n_words / np.maximum(lengths, 1)
        for lag in (1, 2, 3):
            again = (sums[lag:] == sums[:-lag]) & (home[lag:] == home[:-lag])
            features[:, N_CLASSES + lag] = np.bincount(home[lag:][again], minlength=n) / np.maximum(n_words, 1)
    return features, counts


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class AttentionModel:
    """Passage encoder, gated attention and document classifier."""

    weights: dict[str, np.ndarray]
    mean: np.ndarray
    scale: np.ndarray

    @classmethod
    def start(cls, features: np.ndarray, hidden: int = 16, gates: int = 8, seed: int = 0) -> AttentionModel:
        draw = np.random.default_rng(seed)
        shapes = {"encode": (features.shape[1], hidden), "shift": (hidden,), "value": (hidden, gates),
                  "gate": (hidden, gates), "attend": (gates,), "decide": (hidden,), "bias": ()}
        weights = {name: draw.normal(0, 1 / np.sqrt(shape[0] if shape else 1), shape) * (len(shape) > 0 and name != "shift")
                   for name, shape in shapes.items()}
        return cls(weights, features.mean(0), features.std(0) + 1e-2 * (np.arange(features.shape[1]) >= N_FORM) + 1e-3)

    def forward(self, features: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """The score of every document, and the steps that led to it."""
        w, starts = self.weights, np.cumsum(counts) - counts
        inputs = np.clip((features - self.mean) / self.scale, -10, 10)
        encoded = np.tanh(inputs @ w["encode"] + w["shift"])
        value, gate = np.tanh(encoded @ w["value"]), _sigmoid(encoded @ w["gate"])
        attention = np.exp((value * gate) @ w["attend"])
        attention /= np.repeat(np.add.reduceat(attention, starts), counts)
        document = np.add.reduceat(attention[:, None] * encoded, starts)
        score = _sigmoid(document @ w["decide"] + w["bias"])
        return score, {"inputs": inputs, "encoded": encoded, "value": value, "gate": gate,
                       "attention": attention, "document": document}

    def gradients(self, features: np.ndarray, counts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """How the mean log loss changes with each weight."""
        w, starts = self.weights, np.cumsum(counts) - counts
        score, s = self.forward(features, counts)
        error = (score - labels) / len(labels)
        to_passage = np.repeat(error[:, None] * w["decide"], counts, axis=0)
        pull = s["attention"] * (to_passage * s["encoded"]).sum(1)
        pull -= s["attention"] * np.repeat(np.add.reduceat(pull, starts), counts)
        gated = pull[:, None] * w["attend"]
        by_value = gated * s["gate"] * (1 - s["value"] ** 2)
        by_gate = gated * s["value"] * s["gate"] * (1 - s["gate"])
        by_encoded = s["attention"][:, None] * to_passage + by_value @ w["value"].T + by_gate @ w["gate"].T
        by_input = by_encoded * (1 - s["encoded"] ** 2)
        return {"encode": s["inputs"].T @ by_input, "shift": by_input.sum(0), "value": s["encoded"].T @ by_value,
                "gate": s["encoded"].T @ by_gate, "attend": (s["value"] * s["gate"]).T @ pull,
                "decide": s["document"].T @ error, "bias": error.sum()}

    def train(self, features: np.ndarray, counts: np.ndarray, labels: np.ndarray, steps: int = 400,
              rate: float = 0.02, decay: float = 1e-4) -> None:
        """Adam over all training documents at once."""
        first = {name: np.zeros_like(w) for name, w in self.weights.items()}
        second = {name: np.zeros_like(w) for name, w in self.weights.items()}
        for step in range(1, steps + 1):
            for name, slope in self.gradients(features, counts, labels).items():
                slope = slope + decay * self.weights[name]
                first[name] = 0.9 * first[name] + 0.1 * slope
                second[name] = 0.999 * second[name] + 0.001 * slope**2
                move = first[name] / (1 - 0.9**step) / (np.sqrt(second[name] / (1 - 0.999**step)) + 1e-8)
                self.weights[name] = self.weights[name] - rate * move


def score_texts(model: AttentionModel | None, texts: pa.Array) -> pa.Array:
    scores, start = [np.empty(0)], 0
    rows = max(1, int(len(texts) * ENCODE_BYTES / max(texts.nbytes, 1)))
    while start < len(texts):
        part = texts.slice(start, rows)
        scores.append(model.forward(*encode_passages(part))[0] if model else np.full(len(part), 0.5))
        start += rows
    return pa.array(np.concatenate(scores), pa.float64())


def quality_score(model: AttentionModel | None, text: str = "text") -> Column:
    """The score of a text column, 0 to 1.  An empty or null text has a score too."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return score_texts(model, texts)

    return score(F.col(text))


def is_held_out(id_col: str = "doc_id") -> Column:
    """A fifth of the documents, whose labels are never learned from."""
    return F.crc32(F.col(id_col).cast("string")) % 5 == 0


def train_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality", limit: int = TRAIN_DOCUMENTS) -> AttentionModel | None:
    """Learn from at most `limit` labelled documents outside the held-out fifth.

    Null labels and identifiers are left out.  Without labels of both kinds there is
    nothing to learn, and every text scores 0.5."""
    known = labels.filter(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & ~is_held_out(id_col))
    sample = known.select(F.col(id_col).alias("_id"), F.col(label_col).cast("double").alias("_label"))
    sample = sample.orderBy(F.xxhash64("_id"), "_id", "_label").limit(limit)

    @F.arrow_udf("struct<features: binary, passages: int>")
    def encode(texts: pa.Array) -> pa.Array:
        encoded = [encode_passages(texts.slice(i, 1)) for i in range(len(texts))]
        return pa.StructArray.from_arrays(
            [pa.array([x.tobytes() for x, _ in encoded], pa.binary()), pa.array([int(n[0]) for _, n in encoded], pa.int32())],
            ["features", "passages"],
        )

    # The sample has at most `limit` rows of two numbers, so every task can hold it.
    rows = (
        docs.select(F.col(id_col).alias("_of"), F.col(text_col).alias("_text"))
        .join(F.broadcast(sample), F.col("_of") == F.col("_id"))
        .select("_id", "_label", encode("_text").alias("x")).select("_id", "_label", "x.*").toArrow().sort_by("_id")
    )
    answers = rows["_label"].to_numpy()
    if len(np.unique(answers)) < 2:
        return None
    features = np.frombuffer(b"".join(rows["features"].to_pylist()), np.float32).reshape(-1, N_FEATURES)
    model = AttentionModel.start(features)
    model.train(features, rows["passages"].to_numpy().astype(np.int64), answers)
    return model


def keep_good_documents(docs: DataFrame, labels: DataFrame, least: float = ACCEPT_SCORE) -> DataFrame:
    """The documents with at least that score, with all their columns.

    A null text is scored like an empty one; repeated rows get the same score and stay or
    go together; without labels of both kinds every document stays."""
    return docs.filter(quality_score(train_model(docs, labels)) >= least)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labelled ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = train_model(docs, read_table(spark, tables_dir, "labels"))
    scored = docs.select("doc_id", is_held_out().alias("held_out"), quality_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPT_SCORE).cast("int"))
