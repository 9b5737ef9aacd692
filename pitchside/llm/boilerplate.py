"""Lines that many sites carry, found by distinct-site sketches and cut from documents."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.llm.common import append_columns, saved, unused

#: Sites that must carry a line before it counts as boilerplate.
SITES = 3
#: Lines of so many words are copied text wherever they repeat, so that fewer sites are enough.
LONG = 50
LONG_SITES = 2
#: Shorter lines may be common phrases, so that more sites must carry them.
WORDS = 4
SHORT_SITES = 10
#: Size of a sketch (2^SKETCH registers) and three times its relative error.
SKETCH = 10
MARGIN = 3 * 1.04 / 2 ** (SKETCH / 2)
#: Stands for a missing id; it sorts after all others.
_NO_ID = (1 << 63) - 1

# Letters of scripts that put no spaces between words; two of them count as a word.
_UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"


def _lines(df: DataFrame, sites: int, words: int) -> DataFrame:
    """Digests (two independent 64-bit ones) of each document's lines, without outer white space.

    ``least`` is the number of sites that make the line boilerplate.  Short lines without any letter or digit
    (brackets, rules) are layout and left out.
    """
    # White space is evened out before the split: columns made of a line are computed anew at each use.
    text = F.regexp_replace("text", r"[ \t\x0B\f\r]{2,}|[\t\x0B\f\r]", " ")
    lines = df.select("id", "row", "site", F.posexplode(F.split(text, "\n")).alias("at", "line"))
    lines = lines.withColumn("line", F.trim("line"))
    spaces = F.length("line") - F.length(F.replace("line", F.lit(" "), F.lit("")))
    # Such letters take three bytes, so lines with hardly more bytes than letters need no search for them.
    wide = F.octet_length("line") > F.length("line") * 1.25
    unspaced = F.when(wide, F.regexp_count("line", F.lit(_UNSPACED))).otherwise(0)
    lines = lines.withColumn("words", spaces + 1 + F.floor(unspaced / 2))
    least = (
        F.when(F.col("words") >= LONG, min(sites, LONG_SITES))
        .when(F.col("words") >= words, sites)
        .otherwise(max(sites, SHORT_SITES))
    )
    return lines.filter((F.col("words") >= words) | F.col("line").rlike(r"[\p{L}\p{N}]")).select(
        "id",
        "row",
        "site",
        "at",
        F.xxhash64("line").alias("a"),
        F.xxhash64(F.lit(1), "line").alias("b"),
        least.alias("least"),
    )


def spread_lines(lines: DataFrame) -> DataFrame:
    """Lines on at least ``least`` sites, as digests ``a`` and ``b`` with the smallest id that has them.

    Sketches merge before the shuffle, so a line of a third of all documents costs one small row per
    task.  Lines of a single site, which are most, get no sketch.  Only lines whose estimate could be on
    either side of the limit are counted exactly.
    """
    ends = lines.groupBy("a", "b", "least").agg(F.min("site").alias("low"), F.max("site").alias("high"))
    sketched = lines.join(ends.filter("low != high or least < 2").select("a", "b"), ["a", "b"], "left_semi")
    estimates = saved(
        sketched.groupBy("a", "b", "least")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH)).alias("sites"), F.min("id").alias("first"))
        .filter(F.col("sites") >= F.col("least") * (1 - MARGIN)),
        "line-sites",
    )
    sure = F.col("sites") > F.col("least") * (1 + MARGIN)
    near = estimates.filter(~sure).select("a", "b", "least", "first")
    exact = (
        lines.select("a", "b", "site")
        .join(near, ["a", "b"])
        .groupBy("a", "b", "least", "first")
        .agg(F.count_distinct("site").alias("sites"))
        .filter("sites >= least")
    )
    return estimates.filter(sure).select("a", "b", "first").unionByName(exact.select("a", "b", "first"))


def cut_boilerplate(
    df: DataFrame,
    sites: int = SITES,
    words: int = WORDS,
    id_column: str = "doc_id",
    site: str | Column = "source",
    text: str = "text",
) -> DataFrame:
    """``df`` without the lines that at least ``sites`` sites carry.

    Two sites are enough for lines of ``LONG`` words; those of fewer than ``words`` words need ``SHORT_SITES``.
    The document with the smallest id keeps such a line, so text copied between sites survives once.  Lines are
    compared without outer and repeated white space.  Adds ``n_cut``, the number of lines cut; a column of that
    name is replaced.  Null texts stay null; a text that loses every line becomes empty.  A missing site is a site of
    its own.  Rows without an id keep a line only where no row with an id has it.
    """
    site = df[site] if isinstance(site, str) else site
    row = F.xxhash64(df[text])
    docs = df.select(
        F.coalesce(df[id_column].cast("bigint"), F.lit(_NO_ID)).alias("id"),
        row.alias("row"),
        # A digest, since sketches leave out empty strings and nulls.
        F.xxhash64(site.cast("string"), site.isNull()).alias("site"),
        df[text].alias("text"),
    )
    lines = saved(_lines(docs, sites, words), "lines")  # read four times below
    cuts = (
        lines.join(spread_lines(lines), ["a", "b"])
        .filter("id != first")
        .groupBy("id", "row")
        .agg(F.collect_set("at").alias("cut"))
    )
    key, row_key, gone_lines = unused(df, "id", "row", "cut")
    keyed = df.withColumns({key: F.coalesce(df[id_column].cast("bigint"), F.lit(_NO_ID)), row_key: row})
    cuts = cuts.withColumnsRenamed({"id": key, "row": row_key, "cut": gone_lines})
    marked = keyed.join(cuts, [key, row_key], "left").drop(key, row_key)

    def cutter():
        def cut(part: pa.RecordBatch) -> list[list]:
            texts, counts = [], []
            for value, gone in zip(part.column(text), part.column(gone_lines), strict=True):
                value, gone = value.as_py(), set(gone.as_py() or ())
                if gone:
                    value = "\n".join(line for i, line in enumerate(value.split("\n")) if i not in gone)
                texts.append(value)
                counts.append(len(gone))
            return [texts, counts]

        return cut

    fields = [(text, "string", pa.string()), ("n_cut", "bigint", pa.int64())]
    order = [c for c in df.columns if c.lower() != "n_cut"]
    return append_columns(marked, text, fields, cutter).select(*order, "n_cut")
