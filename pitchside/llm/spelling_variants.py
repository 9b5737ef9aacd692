"""Groups the spellings of a word: rare words that differ by one letter from a much more frequent one.

Words are cut into grams of variable length: two letters, or more where the longer gram is itself frequent.  A
changed letter affects only the grams around it.  For each place of a word where a letter may have been
inserted, deleted or replaced, the grams that cannot be affected must all be in the other word too; their lists
are merged by one key that stands for all of them, and the pairs found are compared letter by letter.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.llm.common import append_columns, saved
from pitchside.operators.ranking import number_rows

#: A word is a longest stretch of these letters; only A to Z are lower-cased.
LETTER = r"[A-Za-zÀ-ÿ]"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEAST_LETTERS = 7
LEAST_COUNT = 2
#: A form occurs at least this many times as often as its variant.
RATIO = 10
#: Lengths of grams, and the least share of all grams of its length that a longer gram must have.
SHORTEST, LONGEST = 2, 3
GRAM_SHARE = 1 / 4000
#: Longer words share a whole half, which is long enough to find them by.
LONG_WORD = 64


def count_words(docs: DataFrame, text: str = "text", letters: int = LEAST_LETTERS, least: int = LEAST_COUNT) -> DataFrame:
    """(word, n): the words of at least ``letters`` letters that occur at least ``least`` times in all texts."""
    # A stretch is matched from its first letter on, so that one match is the whole stretch.
    found = F.regexp_extract_all(F.col(text), F.lit(f"{LETTER}{{{letters},}}"), 0)
    written = docs.select(F.explode(found).alias("written")).groupBy("written").agg(F.count(F.lit(1)).alias("n"))
    words = written.groupBy(F.translate("written", UPPER, LOWER).alias("word")).agg(F.sum("n").alias("n"))
    return words.filter(F.col("n") >= least)


def frequent_grams(words: DataFrame, share: float = GRAM_SHARE) -> frozenset[str]:
    """The grams longer than the shortest that make up more than ``share`` of the grams of their length.

    There are fewer than 1 / ``share`` of each length, whatever the number of words."""
    size = F.length("word")

    def grams_of(q: int) -> Column:
        return F.transform(F.sequence(F.lit(1), size - q + 1), lambda p: F.substring("word", p, F.lit(q)))

    grams = F.flatten(F.array(*map(grams_of, range(SHORTEST + 1, LONGEST + 1))))
    counted = words.select(F.explode(grams).alias("gram")).groupBy("gram").agg(F.count(F.lit(1)).alias("n"))
    totals = words.agg(*[F.sum(size - q + 1).alias(str(q)) for q in range(SHORTEST + 1, LONGEST + 1)]).first()
    least = [(q, (totals[str(q)] or 0) * share) for q in range(SHORTEST + 1, LONGEST + 1)]
    frequent = F.lit(False)
    for q, n in least:
        frequent |= (F.length("gram") == q) & (F.col("n") > n)
    return frozenset(r.gram for r in counted.filter(frequent).collect())


class Grams:
    """Which grams of a word stay the same when one of its letters changes."""

    def __init__(self, longer: frozenset[str]) -> None:
        self.longer = longer
        self.starts = {g[:k] for g in longer for k in range(1, len(g))}
        self.ends = {g[k:] for g in longer for k in range(1, len(g))}

    def bounds(self, word: str) -> tuple[list[int], list[int]]:
        """For each place i: how many first letters the grams cover that no change at or after i affects, and
        from which letter on they cover the rest that no change before i affects.

        The first depends on ``word[:i]`` alone and the second on ``word[i:]`` alone."""
        n = len(word)
        end = []
        for p in range(n - SHORTEST + 1):
            k = min(LONGEST, n - p)
            while k > SHORTEST and word[p : p + k] not in self.longer:
                k -= 1
            end.append(p + k)
        left, right = [], []
        for i in range(n + 1):
            # The first gram that might be a longer one if other letters followed.
            first = max(0, i - LONGEST + 1)
            while first < i and i - first >= SHORTEST and word[first:i] not in self.starts:
                first += 1
            left.append(max(end[max(0, first - LONGEST) : first], default=0))
            # How far a gram that starts before i might reach.
            reach = min(LONGEST - 1, n - i)
            while reach >= SHORTEST and word[i : i + reach] not in self.ends:
                reach -= 1
            right.append(next((p for p in range(i, len(end)) if end[p] - i > reach), n))
        return left, right


def _keyed(words: DataFrame, longer: frozenset[str]) -> DataFrame:
    """(key, place, skip, id, word): one row per place of a word where a letter may be missing (skip 0) or other
    (skip 1) than in a similar word.  The key stands for all grams that such a change leaves."""
    places = pa.list_(pa.int16())

    def make():
        grams = Grams(longer)

        def compute(batch: pa.RecordBatch) -> list[list]:
            return list(zip(*map(grams.bounds, batch.column("word").to_pylist()), strict=True))

        return compute

    bounded = append_columns(
        words.filter(F.length("word") <= LONG_WORD).select("id", "word"),
        "word",
        [("left", "array<smallint>", places), ("right", "array<smallint>", places)],
        make,
    )
    size = F.length("word")
    slots = bounded.select("*", F.explode(F.sequence(F.lit(0), 2 * size)).alias("slot"))
    place, skip = F.shiftright("slot", 1), F.col("slot").bitwiseAND(1)
    return slots.filter(size + 1 - skip <= LONG_WORD).select(
        F.xxhash64(
            place,
            size + 1 - skip,
            F.substring("word", F.lit(1), F.get("left", place).cast("int")),
            F.substring("word", F.get("right", place + skip) + 1, size),
        ).alias("key"),
        place.alias("place"),
        skip.alias("skip"),
        "id",
        "word",
    )


def _differ_at(a: str, b: str) -> Column:
    """Words ``a`` and ``b`` are equal but for the letter at a's place, the first at which they differ."""
    place = F.col(f"{a}.place")

    def part(side: str, start: Column, size: Column) -> Column:
        return F.substring(F.col(f"{side}.word"), start, size)

    def rest(side: str) -> Column:
        return part(side, place + F.col(f"{side}.skip") + 1, F.length(f"{side}.word"))

    return (
        (part(a, place + 1, F.lit(1)) != part(b, place + 1, F.lit(1)))
        & (rest(a) == rest(b))
        & (part(a, F.lit(1), place) == part(b, F.lit(1), place))
    )


def near_words(words: DataFrame) -> DataFrame:
    """(id, near): both orders of each pair of ``words`` (id, word) that one inserted, deleted or replaced letter
    turns into each other."""
    keyed = _keyed(words, frequent_grams(words.filter(F.length("word") <= LONG_WORD)))
    # Words with the same key differ in three neighbouring letters at most, which bounds their number.
    same = (F.col("a.key") == F.col("b.key")) & (F.col("a.place") == F.col("b.place"))
    pairs = keyed.alias("a").join(keyed.alias("b"), same & _differ_at("a", "b"))

    size = F.length("word")
    halves = words.filter(size >= LONG_WORD).select(
        "id", "word", F.explode(F.array(size, size + 1)).alias("longer")
    )
    half = F.floor(F.col("longer") / 2).cast("int")
    rest = F.col("longer") - half
    halves = halves.filter(F.col("longer") > LONG_WORD).select(
        "id",
        "word",
        (size == F.col("longer")).alias("whole"),
        F.explode(
            F.array(
                F.xxhash64("longer", F.lit("first"), F.substring("word", F.lit(1), half)),
                F.xxhash64("longer", F.lit("last"), F.substring("word", size - rest + 1, rest)),
            )
        ).alias("key"),
    )
    # One word of each pair has the length that the key was made for.
    close = (F.col("a.whole") | F.col("b.whole")) & (F.levenshtein("a.word", "b.word", 1) == 1)
    close &= F.col("a.key") == F.col("b.key")
    long_pairs = halves.alias("a").join(halves.alias("b"), close)
    names = (F.col("a.id").alias("id"), F.col("b.id").alias("near"))
    return pairs.select(*names).unionByName(long_pairs.select(*names).distinct())


def spelling_variants(
    docs: DataFrame, text: str = "text", letters: int = LEAST_LETTERS, least: int = LEAST_COUNT, ratio: int = RATIO
) -> DataFrame:
    """(word, n, n_near, form, form_n, root) for each word of the texts, see ``count_words``.

    n_near counts the words that differ by one letter.  The most frequent of them (the first in code-point order
    among equals) is the word's form if it occurs at least ``ratio`` times as often; else the form is null.  root
    is the last word on the way from form to form, or the word itself.  Null and empty texts have no words.
    """
    if ratio < 2:
        raise ValueError("a form must occur more often than its variant")
    # Ids follow the number of occurrences, so that the smallest id near a word is that of its form.
    counted = saved(count_words(docs, text, letters, least), "word-counts")
    words = saved(number_rows(counted, [F.col("n").desc(), F.col("word").asc()], "id").select("id", "word", "n"), "words")
    near = near_words(words).groupBy("id").agg(F.count(F.lit(1)).alias("n_near"), F.min("near").alias("form_id"))
    forms = words.select(F.col("id").alias("form_id"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    chosen = near.join(forms, "form_id").join(words.select("id", "n"), "id")
    chosen = saved(chosen.withColumn("has_form", F.col("form_n") >= ratio * F.col("n")).drop("n"), "word-forms")

    links = chosen.filter("has_form").select("id", F.col("form_id").alias("root_id"))
    # Each form is ``ratio`` times as frequent, which bounds the way to the root; every step doubles what is covered.
    most = words.agg(F.max("n")).first()[0] or 0
    longest = 0
    while least * ratio ** (longest + 1) <= most:
        longest += 1
    covered = 1
    while covered < longest:
        onward = links.select(F.col("id").alias("root_id"), F.col("root_id").alias("next"))
        links = links.join(onward, "root_id", "left").select("id", F.coalesce("next", "root_id").alias("root_id"))
        covered *= 2
    roots = links.join(words.select(F.col("id").alias("root_id"), F.col("word").alias("root")), "root_id")
    return (
        words.join(chosen, "id", "left")
        .join(roots.select("id", "root"), "id", "left")
        .select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
            F.when(F.col("has_form"), F.col("form")).alias("form"),
            F.when(F.col("has_form"), F.col("form_n")).alias("form_n"),
            F.coalesce("root", "word").alias("root"),
        )
    )
