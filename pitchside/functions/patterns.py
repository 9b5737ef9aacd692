"""Build regular expressions from dictionary terms, treating every term as a literal."""

from __future__ import annotations

from collections.abc import Sequence

# Characters with a meaning in Java (and RE2) regular expressions outside a class.
_META = set("\\^$.|?*+()[]{}")

# Unicode letters and decimal digits: what counts as part of a word for search.
WORD_CHAR = r"[\p{L}\p{Nd}]"
NON_WORD_CHAR = r"[^\p{L}\p{Nd}]"


def escape_literal(term: str) -> str:
    """Escape ``term`` so that a regex matches exactly its characters."""
    return "".join("\\" + ch if ch in _META else ch for ch in term)


def ordered_alternation(terms: Sequence[str]) -> str:
    """One alternation that tries ``terms`` in the given order at each position.

    Java's regex engine takes the first alternative that matches at a position,
    not the longest, and continues after the match, so matches never overlap.
    That is exactly the dictionary rule: the first listed term wins.
    """
    if not terms:
        raise ValueError("cannot build a pattern from an empty dictionary")
    if any(t == "" for t in terms):
        raise ValueError("dictionary terms must not be empty")
    return "|".join(escape_literal(t) for t in terms)


def whole_word_alternation(terms: Sequence[str]) -> str:
    """Case-folded whole-word search for any term; a space inside a term matches
    any run of characters that are neither letters nor digits."""
    if not terms:
        raise ValueError("cannot build a pattern from an empty dictionary")
    parts = []
    for term in terms:
        words = [w for w in term.split(" ") if w != ""]
        if not words:
            raise ValueError("dictionary terms must not be empty")
        parts.append((NON_WORD_CHAR + "+").join(escape_literal(w) for w in words))
    return f"(?<!{WORD_CHAR})(?:{'|'.join(parts)})(?!{WORD_CHAR})"
