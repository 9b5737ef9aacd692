"""Column expressions that clean post text, split it into words and count them.

Every step deletes characters without putting anything in their place, so the
neighbours of a deleted character fuse ("Atlético-MG" becomes "atléticomg").
All of it runs as native Spark expressions inside the JVM.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Step 1: a handle ('@' and a run of ASCII word characters), a lone hash sign, or
# an 'https' link up to the next whitespace; one left-to-right pass, case-sensitive.
MARKUP = r"@\w+|#|https\S+"
# Step 2: every code point above U+00FF (emoji, other scripts, combining marks).
NON_LATIN1 = r"[^\x00-\xff]+"
# Step 3: ASCII and Latin-1 punctuation and symbols.
PUNCTUATION = r"[\x21-\x2f\x3a-\x40\x5b-\x60\x7b-\xbf]"
# Steps 2 and 3 together: keep controls, space, digits, ASCII letters and U+00C0-U+00FF.
NOT_KEPT = r"[^\x00-\x20\x30-\x39\x41-\x5a\x61-\x7a\xc0-\xff]+"
# Word separators: each single space, tab, line feed, vertical tab, form feed, carriage return.
WHITESPACE = r"[ \t\n\x0B\f\r]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_markup(text: Column | str) -> Column:
    return F.regexp_replace(_col(text), MARKUP, "")


def strip_non_latin1(text: Column | str) -> Column:
    return F.regexp_replace(_col(text), NON_LATIN1, "")


def strip_punctuation(text: Column | str) -> Column:
    return F.regexp_replace(_col(text), PUNCTUATION, "")


def clean_text(text: Column | str) -> Column:
    """Markup, then non-Latin-1 code points and punctuation, then lower case.

    Steps 2 and 3 delete characters chosen one at a time, so one character class
    does both in a single pass with the same result.
    """
    return F.lower(F.regexp_replace(strip_markup(text), NOT_KEPT, ""))


def _base_letters() -> dict[str, str]:
    """Every accented Latin letter with the letter that is left without its accents."""
    bases = {}
    for code in [*range(0xC0, 0x250), *range(0x1E00, 0x1F00)]:
        plain = "".join(c for c in unicodedata.normalize("NFD", chr(code)) if not unicodedata.combining(c))
        if len(plain) == 1 and plain != chr(code):
            bases[chr(code)] = plain
    return bases


BASE_LETTERS = _base_letters()


def unaccent(text: Column | str) -> Column:
    """Accented Latin letters replaced by their base letters; letters such as ß, ø and æ have none and stay."""
    return F.translate(_col(text), "".join(BASE_LETTERS), "".join(BASE_LETTERS.values()))


def tokenize(text: Column | str) -> Column:
    """Split on each whitespace character and drop the empty pieces; null gives []."""
    words = F.array_remove(F.split(_col(text), WHITESPACE, -1), "")
    return F.coalesce(words, F.array().cast("array<string>"))


def run_starts(sorted_words: Column | str) -> Column:
    """Indexes where a run of equal words begins in a sorted array."""
    s = _col(sorted_words)
    return F.filter(
        F.transform(s, lambda _, i: i),
        lambda i: F.when(i == 0, F.lit(True)).otherwise(s[i] != s[i - 1]),
    )


def run_lengths(sorted_words: Column | str, starts: Column | str) -> Column:
    """Word counts of a sorted array, as ``array<struct<word, count>>``.

    A run's count is the distance from its start to the next run start.  Both
    arguments must be column references, not expressions, so that neither the
    sort nor the run starts is evaluated again inside the lambdas; that keeps
    the work linear after the sort.
    """
    s = _col(sorted_words)
    b = _col(starts)
    n_runs = F.size(b)
    return F.transform(
        b,
        lambda start, j: F.struct(
            s[start].alias("word"),
            (F.when(j + 1 < n_runs, b[j + 1]).otherwise(F.size(s)) - start)
            .cast("int")
            .alias("count"),
        ),
    )


def with_word_counts(df: DataFrame, words: str, out: str = "words_count") -> DataFrame:
    """Add ``out``: one (word, count) per distinct word of ``words``, sorted by word
    in binary order."""
    srt, bnd = f"__sorted_{out}", f"__starts_{out}"
    counted = (
        df.withColumn(srt, F.sort_array(F.col(words)))
        .withColumn(bnd, run_starts(srt))
        .withColumn(out, run_lengths(srt, bnd))
        .drop(srt, bnd)
    )
    return fence(counted, [out])


def fence(df: DataFrame, computed: list[str]) -> DataFrame:
    """Pass ``computed`` columns through a one-row generator.

    The optimizer cannot inline a generator's output into later expressions or
    push a filter on it below the generator, so each expensive column is
    evaluated exactly once per row, however often later steps refer to it.
    """
    others = [c for c in df.columns if c not in computed]
    return df.select(*others, F.inline(F.array(F.struct(*computed)))).select(*df.columns)
