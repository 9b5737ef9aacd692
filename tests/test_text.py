"""Cleaning, tokenising and word counting against the plain-Python rules."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from pitchside.functions import text as T
from tests import brute

# Made-up post texts for the test, each with one kind of dirt.
ODD_TEXTS = [
    None,
    "",
    "   ",
    "RT @fan_1: Vamos Real Aurora!! #VamosAurora https://t.co/abc123 fim",
    "@joão viu o jogo",
    "link http://x.com/a e HTTPS://Y.COM/B ficam; https sozinho fica",
    "https\tdepois",
    "Atlético-MG × Cruzada ÷ 2º lugar, 1ª vez 45°",
    "emoji 😀⚽ e flag 🇧🇷 e 漢字 e combinação á",
    "tabs\tand\r\nnew\x0blines\fhere nbsp",
    "@ @@ ## #@x a@b",
    "ÀÉÎÕÜ ÇÑ ß ÿ",
    "palavra palavra Palavra palavra",
    "https",
    "httpsx",
]


def _random_texts(n: int, seed: int = 7) -> list[str]:
    rng = random.Random(seed)
    alphabet = list("abcXYZ01_ @#:/.-!?\t\n\r") + ["https", "http", "º", "á", "×", "😀", " ", "ção"]
    return ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 40))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts(spark):
    rows = [(i, t) for i, t in enumerate(ODD_TEXTS + _random_texts(300))]
    return spark.createDataFrame(rows, "id long, text string"), dict(rows)


@pytest.mark.parametrize(
    "fn, ref",
    [
        (T.strip_markup, brute.strip_markup),
        (lambda c: T.strip_non_latin1(T.strip_markup(c)), lambda s: brute.strip_non_latin1(brute.strip_markup(s))),
        (
            lambda c: T.strip_punctuation(T.strip_non_latin1(T.strip_markup(c))),
            lambda s: brute.strip_punctuation(brute.strip_non_latin1(brute.strip_markup(s))),
        ),
        (T.clean_text, brute.clean),
    ],
)
def test_cleaning_steps(texts, fn, ref):
    df, src = texts
    got = {r.id: r.out for r in df.select("id", fn("text").alias("out")).collect()}
    assert got == {i: ref(t) for i, t in src.items()}


def test_cleaning_is_idempotent_unless_a_link_appears(texts):
    # Lower-casing can turn a kept 'HTTPS://x' into 'httpsx', which a second
    # cleaning removes as a link; every other text is a fixed point.
    df, _ = texts
    once = df.select("id", T.clean_text("text").alias("c"))
    changed = once.where(~F.equal_null(T.clean_text("c"), F.col("c")))
    assert changed.where(~F.col("c").rlike(r"https\S")).count() == 0
    assert changed.count() == 1


def test_examples():
    assert brute.clean("@joão") == "ão"
    assert brute.clean("Real-Aurora") == "realaurora"


def test_tokenize_and_counts(texts):
    df, src = texts
    words = df.select("id", T.clean_text("text").alias("c")).withColumn("words", T.tokenize("c"))
    counted = T.with_word_counts(words, "words", "wc").collect()
    for r in counted:
        want = brute.tokenize(brute.clean(src[r.id]))
        assert r.words == want
        assert [(x.word, x["count"]) for x in r.wc] == brute.word_counts(want)
        assert sum(x["count"] for x in r.wc) == len(r.words)
