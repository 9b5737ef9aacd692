"""Periodic runs of made-up words, against a search through all periods."""

from __future__ import annotations

import random

import numpy as np

from pitchside.llm.periodic_runs import find_runs, lyndon_lengths, mark_runs
from pitchside.llm.queries import run_digests


def all_runs(word, least_repeats, least_words):
    n, found = len(word), set()
    for p in range(1, n // 2 + 1):
        for a in range(n - p):
            b = a
            while b + p < n and word[b] == word[b + p]:
                b += 1
            size = b + p - a
            if a and word[a - 1] == word[a - 1 + p] or size < max(least_words, least_repeats * p, 2 * p):
                continue
            if not any(word[a : a + size - q] == word[a + q : a + size] for q in range(1, p)):
                found.add((a, size, p))
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up_word(rng):
    word = [rng.randrange(rng.randint(1, 4)) for _ in range(rng.randint(1, 40))]
    a, p = rng.randrange(len(word)), rng.randint(1, 6)
    return word[: a + p] + [word[a + i % len(word[a : a + p])] for i in range(rng.randint(0, 20))]


def test_lyndon_lengths_and_runs_equal_all_pairs():
    rng = random.Random(3)
    for _ in range(1500):
        word = made_up_word(rng)
        longest = [next((j for j in range(i + 1, len(word)) if word[j:] < word[i:]), len(word)) - i for i in range(len(word))]
        assert lyndon_lengths(word) == longest
        for repeats, words in ((4, 6), (2, 2), (3, 1)):
            assert find_runs(np.array(word), repeats, words) == all_runs(word, repeats, words)


def test_texts_keep_one_period_of_each_run(spark):
    rng = random.Random(4)
    texts = [" ".join("abcd"[i] for i in made_up_word(rng)) for _ in range(200)]
    texts += [None, "", " \n", "é " * 7, "x y\t" * 30_000 + "end", "one two three", "x x x x x x x x"]
    rows = [(i, t, "old") for i, t in enumerate(texts)] * 2  # repeated rows
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = mark_runs(docs).collect()
    assert len(got) == len(rows)
    for r in got:
        words = (texts[r.doc_id] or "").encode().split()
        if len(words) > 1000:
            assert r.runs == [(0, 60_000, 2)] and r.collapsed == "x y end"
            continue
        runs = all_runs(words, 4, 6)
        dropped = {i for a, size, p in runs for i in range(a + p, a + size)}
        assert [tuple(x) for x in r.runs] == runs
        assert r.collapsed == b" ".join(w for i, w in enumerate(words) if i not in dropped).decode()
    assert mark_runs(docs.limit(0)).count() == 0


def test_digests_name_the_longest_run(spark):
    docs = spark.createDataFrame([(1, "a a a a a a b c b c b c b c"), (2, None)], "doc_id long, text string")
    one, none = run_digests(docs).orderBy("doc_id").collect()
    assert (one.n_runs, one.start, one.length, one.period, one.exponent_milli) == (2, 6, 8, 2, 4000)
    assert (none.n_runs, none.start, none.length, none.period, none.exponent_milli) == (0, None, None, None, None)
    assert none.runs_sha256 == none.collapsed_sha256 != one.collapsed_sha256
