"""Plain-Python versions of the text rules, written character by character, to
check the Spark expressions against."""

from __future__ import annotations

from collections import Counter

ASCII_WORD = set("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789_")
WHITESPACE = set(" \t\n\x0b\f\r")


def strip_markup(s: str | None) -> str | None:
    if s is None:
        return None
    out, i = [], 0
    while i < len(s):
        if s[i] == "@" and i + 1 < len(s) and s[i + 1] in ASCII_WORD:
            i += 1
            while i < len(s) and s[i] in ASCII_WORD:
                i += 1
        elif s[i] == "#":
            i += 1
        elif s.startswith("https", i) and i + 5 < len(s) and s[i + 5] not in WHITESPACE:
            i += 5
            while i < len(s) and s[i] not in WHITESPACE:
                i += 1
        else:
            out.append(s[i])
            i += 1
    return "".join(out)


def strip_non_latin1(s: str | None) -> str | None:
    return None if s is None else "".join(c for c in s if ord(c) <= 0xFF)


def _punct(c: str) -> bool:
    o = ord(c)
    return 0x21 <= o <= 0x2F or 0x3A <= o <= 0x40 or 0x5B <= o <= 0x60 or 0x7B <= o <= 0xBF


def strip_punctuation(s: str | None) -> str | None:
    return None if s is None else "".join(c for c in s if not _punct(c))


def clean(s: str | None) -> str | None:
    t = strip_punctuation(strip_non_latin1(strip_markup(s)))
    return None if t is None else t.lower()


def scan(text: str | None, terms: list[str]) -> tuple[list[str], list[tuple[int, int]]]:
    """Distinct terms in order of first match, and the matched spans: at each
    position the first listed term found there wins and matching continues
    after it."""
    if text is None:
        return [], []
    found, spans, i = [], [], 0
    while i < len(text):
        for t in terms:
            if text.startswith(t, i):
                if t not in found:
                    found.append(t)
                spans.append((i, i + len(t)))
                i += len(t)
                break
        else:
            i += 1
    return found, spans


def delete_spans(text: str, spans: list[tuple[int, int]]) -> str:
    out, last = [], 0
    for a, b in spans:
        out.append(text[last:a])
        last = b
    out.append(text[last:])
    return "".join(out)


def tokenize(s: str | None) -> list[str]:
    if s is None:
        return []
    words, cur = [], []
    for c in s:
        if c in WHITESPACE:
            if cur:
                words.append("".join(cur))
            cur = []
        else:
            cur.append(c)
    if cur:
        words.append("".join(cur))
    return words


def word_counts(words: list[str]) -> list[tuple[str, int]]:
    counts = Counter(words)
    return sorted(counts.items(), key=lambda kv: kv[0].encode("utf-8"))


def ordered_synonyms(teams: list[tuple[int, str, str, list[str]]]) -> list[tuple[str, str]]:
    """(synonym, tag) in first-listing order; a repeated synonym takes the tag of
    its last listing."""
    order, tag = [], {}
    for _, _, t, syns in sorted(teams):
        for s in syns:
            if s is None:
                continue
            s = s.replace('"', "")
            if s not in tag:
                order.append(s)
            tag[s] = t
    return [(s, tag[s]) for s in order]


def ordered_terms(contexts: list[tuple[int, str]]) -> list[str]:
    out = []
    for _, term in sorted(contexts):
        if term not in out:
            out.append(term)
    return out


def mentions(posts, teams, contexts):
    """Mention rows (tweet_id, team, contexts, words_count) of posts (id, text)."""
    syn = ordered_synonyms(teams)
    tag = dict(syn)
    terms = ordered_terms(contexts)
    rows = []
    for pid, text in posts:
        c = clean(text)
        found, spans = scan(c, [s for s, _ in syn])
        if c is None or not found:
            continue
        rest = delete_spans(c, spans)
        ctx, _ = scan(rest, terms)
        if not ctx:
            continue
        wc = tuple(word_counts(tokenize(rest)))
        for s in found:
            rows.append((pid, tag[s], tuple(ctx), wc))
    return rows
