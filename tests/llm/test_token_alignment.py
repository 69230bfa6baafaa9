"""Aligned tokens equal a pair-by-pair comparison of what both tokenizer libraries return."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from chartwise.llm import token_alignment

# Made up for the tests: spacing, scripts, bytes without a piece, control strings, a mark that B reads as a space.
TEXTS = [
    None, "", " ", "  two  spaces ", "The cat's hat, the cat", "é漢字🙂 x\n\n y\tz", "<s> </s> <|endoftext|>",
    "a ▁ b", "word " * 9000, "x\x00y ​ z", "aaa aa a aaaa", " lead", "trail ", "It's 1234567 o'clock\r\n \n!",
]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def libraries(files):
    whole = Tokenizer.from_file(files[0])
    whole.encode_special_tokens = True
    return whole, SentencePieceProcessor(model_file=files[1]), {i: t for t, i in token_alignment.byte_level_tokens(files[0]).items()}


@pytest.fixture(scope="module")
def aligner(files):
    with open(files[1], "rb") as model:
        return token_alignment.Aligner(token_alignment.byte_level_tokens(files[0]), model.read())


def _ranges(ids, tokens):
    at, found = 0, []
    for i, token in zip(ids, tokens, strict=True):
        found.append((i, at, at + len(token)))
        at += len(token)
    return found


def _plain(text, libraries):
    """Counts, written groups and linked pairs by comparing every token with every other."""
    whole, pieces, bytes_of = libraries
    a = whole.encode(" " + (text or ""), add_special_tokens=False).ids
    b = pieces.encode(text or "")
    tokens_a = [bytes_of[i] for i in a]
    tokens_b = [bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode() for i in b]
    if not text or b"".join(tokens_a) != (" " + text).encode() or b"".join(tokens_b) != (" " + text).encode():
        return 0, 0, 0, "", Counter()
    a, b = _ranges(a, tokens_a), _ranges(b, tokens_b)
    groups, start = [], 0
    for end in sorted({e for _, _, e in a} & {e for _, _, e in b}):
        groups.append("|".join(",".join(str(i) for i, s, e in side if s >= start and e <= end) for side in (a, b)))
        start = end
    links, first = Counter(), 0
    for i, s, e in a:
        while b[first][2] <= s:
            first += 1
        for j, s2, e2 in b[first:]:
            if s2 >= e:
                break
            links[i, j] += 1
    return len(a), len(b), len(groups), ";".join(groups), links


def _expected(texts, libraries):
    found = [_plain(text, libraries) for text in texts]
    held = Counter(pair for *_, links in found for pair in links)
    highest = {}
    for (a, _), n in held.items():
        highest[a] = max(n, highest.get(a, 0))
    for n_a, n_b, n_groups, written, links in found:
        yield (n_a, n_b, n_groups, links.total(), sum(k for p, k in links.items() if held[p] == highest[p[0]]),
               sum(held[p] * k for p, k in links.items()), hashlib.sha256(written.encode()).hexdigest() if written else "")


def test_links_match_a_plain_comparison(spark, files, libraries):
    texts = [t if t is None or len(t) < 20_000 else t[:3000] for t in TEXTS] + TEXTS[4:6]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    rows = {r[0]: tuple(r)[1:] for r in token_alignment.link_counts(docs, *files).collect()}
    assert [rows[i] for i in range(len(texts))] == list(_expected(texts, libraries))


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(alphabet="abt'’s .,\n\t   é漢▁1", max_size=60), max_size=4))
def test_cutting_between_words_changes_nothing(aligner, libraries, texts):
    found = aligner.align(texts)
    for i, text in enumerate(texts):
        n_a, n_b, n_groups, written, links = _plain(text, libraries)
        assert (found["n_a"][i], found["n_b"][i], found["n_groups"][i], found["groups"][i]) == (n_a, n_b, n_groups, written)
        part = slice(found["offsets"][i], found["offsets"][i + 1])
        pairs = {divmod(int(p), aligner.size_b): int(n) for p, n in zip(found["pairs"][part], found["times"][part], strict=True)}
        assert pairs == links


def test_long_texts(aligner, libraries):
    text = TEXTS[8] + "x" * 20_000
    found = aligner.align([text])
    assert int(found["n_a"][0]) == len(libraries[0].encode(" " + text, add_special_tokens=False).ids)
    assert int(found["n_b"][0]) == len(libraries[1].encode(text))


def test_repeated_rows_clashing_columns_and_empty_tables(spark, files):
    docs = spark.createDataFrame([(1, "a b", "x"), (1, "a b", "x"), (None, None, None)], "doc_id long, text string, pair string")
    rows = sorted(token_alignment.link_counts(docs, *files).collect(), key=lambda r: r["doc_id"] or 0)
    assert [r["doc_id"] for r in rows] == [None, 1, 1] and rows[1] == rows[2]
    assert rows[0]["n_a"] == 0 and rows[1]["count_sum"] == 2 * rows[1]["n_links"]
    assert token_alignment.link_counts(docs.limit(0), *files).count() == 0
