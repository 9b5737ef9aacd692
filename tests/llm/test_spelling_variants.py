"""Spelling variants in made-up texts, against all single-letter changes of each word."""

from __future__ import annotations

import random
import re
from collections import Counter

from pitchside.llm.spelling_variants import LONG_WORD, spelling_variants

LETTERS = "abcdeé"


def neighbours(word, words):
    near = set()
    for i in range(len(word) + 1):
        near |= {word[:i] + word[i + 1 :]}
        near |= {word[:i] + a + word[i + k :] for a in LETTERS + "x" for k in (0, 1)}
    return {w for w in near if w in words and w != word}


def expected(texts, ratio=10):
    counts = Counter(
        re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "")
    )
    counts = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    near = {w: neighbours(w, counts) for w in counts}
    form = {w: min(near[w], key=lambda x: (-counts[x], x), default=None) for w in counts}
    form = {w: f if f and counts[f] >= ratio * counts[w] else None for w, f in form.items()}
    rows = {}
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        rows[w] = (counts[w], len(near[w]), form[w], counts.get(form[w]), root)
    return rows


def made_up_texts():
    rng = random.Random(5)
    # Few letters give many pairs, frequent grams and repeated letters; some words lie around the longest length
    # that is compared place by place.
    stems = ["".join(rng.choice(LETTERS) for _ in range(rng.randint(6, 12))) for _ in range(60)]
    stems += ["ab" * (LONG_WORD // 2) + "c" * k for k in range(3)] + ["a" * LONG_WORD * 3, "aaaaaaa"]
    words = []
    for stem in stems:
        changed = [stem]
        for _ in range(12):
            old = rng.choice(changed)
            i = rng.randrange(len(old))
            changed.append(old[:i] + rng.choice(["", "a", "é", old[i] * 2]) + old[i + 1 :])
        for k, word in enumerate(changed):
            words += [word] * rng.choice([1, 2, 2, 3, 30 if k % 3 else 400])
    rng.shuffle(words)
    texts = [" ".join(words[i : i + 500]).replace("ab", "Ab") for i in range(0, len(words), 500)]
    return texts + [None, "", "É éÉé 12", "short ones only"]


def test_variants_equal_all_single_changes(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string")
    rows = spelling_variants(docs).collect()
    got = {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in rows}
    want = expected(texts)
    assert len(rows) == len(want) and got == want
    assert any(form and form != root for _, _, form, _, root in want.values())


def test_texts_without_words_have_no_variants(spark):
    docs = spark.createDataFrame([(None,), ("",), ("a b",)], "text string")
    assert spelling_variants(docs).collect() == []
    assert spelling_variants(docs.limit(0)).collect() == []
