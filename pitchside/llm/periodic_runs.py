"""Stretches of words that repeat with a fixed period, and texts without the repeats.

A run is a longest possible stretch of words in which words one period apart are equal.  The longest Lyndon
word that starts at each position is found by grouping positions as the first phase of Baier's suffix sorter
does, once under an order of the words and once under its reverse.  Every run holds such a Lyndon word of
just its period's length, so extending these to both sides finds all runs.

Each text is worked on in one task, in time and memory that grow with its length.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pitchside.llm.common import append_columns, utf8_bytes

#: A run holds its period at least this often, and has at least this many words.
LEAST_REPEATS = 4
LEAST_WORDS = 6

Run = tuple[int, int, int]  # start, length, period


def lyndon_lengths(word: list[int]) -> list[int]:
    """The length of the longest Lyndon word that starts at each position.

    Positions are grouped by the prefix known to be Lyndon, first by their letter.  From the highest group
    down, each group's prefix is final: it is appended, as often as it follows, to the prefix of the nearest
    position before it that is in a lower group, and positions so extended form new groups above their old one.
    """
    n = len(word)
    length = [1] * n
    members: list[list[int]] = [[] for _ in range(max(word, default=-1) + 1)]
    for i, letter in enumerate(word):
        members[letter].append(i)
    group = list(word)
    below = list(range(-1, len(members) - 1))
    above = list(range(1, len(members) + 1))
    before = list(range(-1, n))
    after = list(range(1, n + 2))  # position -1 is the last entry of both lists
    top = len(members) - 1
    while top >= 0:
        ends: dict[int, int] = {}
        size = 0
        for i in members[top]:
            if group[i] != top:
                continue
            size = length[i]
            # All positions of higher groups are unlinked, so the one before is in this group or lower,
            # and those of this group are unlinked from left to right.
            left, right = before[i], after[i]
            after[left], before[right] = right, left
            if left >= 0:
                ends[left] = ends.get(left, 0) + 1
        # A prefix followed more often by the highest group's is higher itself.
        new: dict[tuple[int, int], int] = {}
        for i, times in sorted(ends.items(), key=lambda e: -e[1]):
            old = group[i]
            to = new.get((times, old))
            if to is None:
                to = new[times, old] = len(members)
                members.append([])
                upper = above[old]
                below.append(old)
                above.append(upper)
                above[old] = to
                below[upper] = to
            members[to].append(i)
            group[i] = to
            length[i] += times * size
        members[top] = []
        top = below[top]
    return length


def _common(word: bytes, i: int, j: int, most: int, width: int) -> int:
    """How many letters of ``width`` bytes are equal from ``i`` and ``j`` on, ``most`` at the most."""
    done, step = 0, 8
    while done < most:
        step = min(step, most - done)
        a, b = (i + done) * width, (j + done) * width
        if word[a : a + step * width] == word[b : b + step * width]:
            done += step
            step *= 2
        elif step == 1:
            break
        else:
            step = (step + 1) // 2
    return done


def find_runs(word: np.ndarray, least_repeats: int = LEAST_REPEATS, least_words: int = LEAST_WORDS) -> list[Run]:
    """All runs of ``word`` (numbers for words), by start and then period."""
    n = len(word)
    if n < max(least_words, least_repeats):
        return []
    _, ranks = np.unique(word, return_inverse=True)
    forward = ranks.astype(np.int32)
    width = forward.itemsize
    ahead, back = forward.tobytes(), forward[::-1].tobytes()
    found: set[Run] = set()
    at = np.arange(n)
    for letters in (forward, forward.max() - forward):
        periods = np.array(lyndon_lengths(letters.tolist()))
        nexts = at + periods
        # A run's first Lyndon word of its period's length is followed by its own first letter, and by itself
        # in a run that holds three periods.
        inside = np.minimum(nexts, n - 1)
        again = periods[inside] == periods if least_repeats > 2 else forward[inside] == forward
        starts = np.flatnonzero((nexts < n) & again)
        covered: dict[int, int] = {}
        for i, p in zip(starts.tolist(), periods[starts].tolist()):
            if i + p <= covered.get(p, 0):
                continue
            right = i + p + _common(ahead, i, i + p, n - i - p, width)
            left = i - _common(back, n - i, n - i - p, i, width)
            if right - left >= 2 * p:
                covered[p] = right
                if right - left >= max(least_words, least_repeats * p):
                    found.add((left, right - left, p))
    return sorted(found, key=lambda r: (r[0], r[2]))


def _candidates(word: np.ndarray, text: np.ndarray, least_repeats: int, least_words: int) -> np.ndarray:
    """Where runs can be: starts and ends of stretches whose every three words in a row are frequent in their text.

    Three words in a row that lie in a run come again a period later.  They are counted in buckets, which can
    only count too many.
    """
    often = min(least_repeats - 1, max(least_words, least_repeats) - 2)
    if len(word) < 3:
        return np.empty((0, 2), dtype=np.int64)
    key = text[2:].astype(np.uint64)
    for k in range(3):
        key = (key ^ word[k : len(word) - 2 + k].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        key ^= key >> np.uint64(29)
    bits = max(int(len(word)).bit_length() + 2, 10)
    bucket = (key >> np.uint64(64 - bits)).astype(np.int64)
    frequent = (np.bincount(bucket, minlength=1 << bits)[bucket] >= often) & (text[2:] == text[:-2])
    edges = np.flatnonzero(np.diff(np.concatenate(([0], frequent.view(np.int8), [0]))))
    spans = edges.reshape(-1, 2)
    spans[:, 1] += 2
    return spans[spans[:, 1] - spans[:, 0] >= max(least_words, least_repeats)]


def mark_runs(
    docs: DataFrame,
    text: str = "text",
    runs: str = "runs",
    collapsed: str = "collapsed",
    least_repeats: int = LEAST_REPEATS,
    least_words: int = LEAST_WORDS,
) -> DataFrame:
    """``docs`` with the runs of each text and the text without their repeats.

    ``runs`` lists (start, length, period) in words, by start and then period; words are separated by ASCII
    white space and numbered from 0.  ``collapsed`` joins by single spaces the words that remain when each run
    keeps only its first period.  A null or empty text has no runs and collapses to an empty one.  Existing
    columns of these names are replaced.
    """
    if least_repeats < 2:
        raise ValueError("a run repeats its period at least twice")
    run_type = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
    fields = [
        (runs, "array<struct<start:bigint,length:bigint,period:bigint>>", run_type),
        (collapsed, "string", pa.string()),
    ]

    def make():
        def compute(batch: pa.RecordBatch) -> list[list]:
            texts = [(value or b"").split() for value in utf8_bytes(batch.column(text))]
            sizes = np.array([len(words) for words in texts], dtype=np.int64)
            offsets = np.concatenate(([0], np.cumsum(sizes)))
            number = defaultdict(count().__next__)
            ids = np.fromiter((number[w] for words in texts for w in words), dtype=np.int64, count=offsets[-1])
            owner = np.repeat(np.arange(len(texts)), sizes)
            found: list[list[dict]] = [[] for _ in texts]
            repeated: dict[int, np.ndarray] = {}
            for a, b in _candidates(ids, owner, least_repeats, least_words).tolist():
                t = int(owner[a])
                first = a - int(offsets[t])
                for start, length, period in find_runs(ids[a:b], least_repeats, least_words):
                    start += first
                    found[t].append({"start": start, "length": length, "period": period})
                    drop = repeated.setdefault(t, np.zeros(len(texts[t]), dtype=bool))
                    drop[start + period : start + length] = True
            for t, drop in repeated.items():
                texts[t] = [texts[t][i] for i in np.flatnonzero(~drop).tolist()]
            return [found, [b" ".join(words).decode() for words in texts]]

        return compute

    return append_columns(docs, text, fields, make)
