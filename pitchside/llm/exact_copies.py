"""Exact duplicates by deterministic naming of fixed-size blocks.

A text is cut into blocks of equal size.  The distinct blocks are sorted and
numbered; a block's number is its name.  Adjacent pairs of names are then named
the same way, level by level, until each text has one name.  Two texts have the
same name exactly if they are equal, whatever the quality of any hash.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.llm.common import saved, slices, utf8_bytes

BLOCK_BYTES = 16384
_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_RUN = re.compile(b"  +")
#: Stands for a missing id while rows are joined; joins do not match nulls.
_NO_ID = -(1 << 63)
#: The right half of a pair at the odd end of a text; names are never negative.
_NOTHING = -1


def normalise(text: bytes | None) -> bytes:
    """Each run of ASCII white space becomes one space; null is empty."""
    return _RUN.sub(b" ", (text or b"").translate(_SPACE))


def _blocks(text: bytes, size: int) -> list[bytes]:
    return [text[i : i + size] for i in range(0, len(text), size)] or [b""]


def _texts(docs: DataFrame, size: int, seed: int) -> DataFrame:
    """Per text: id, SHA-256 of the normalised text, and its blocks' fingerprints."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts = [normalise(t) for t in utf8_bytes(part.column("text"))]
                prints = [[xxhash.xxh3_128_digest(b, seed) for b in _blocks(t, size)] for t in texts]
                shas = [hashlib.sha256(t).digest() for t in texts]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(shas, pa.binary()), pa.array(prints, pa.list_(pa.binary()))],
                    names=["id", "sha", "prints"],
                )

    return docs.mapInArrow(run, "id bigint, sha binary, prints array<binary>")


def _distinct_blocks(docs: DataFrame, size: int, seed: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                blocks = {b for t in utf8_bytes(part.column("text")) for b in _blocks(normalise(t), size)}
                prints = [xxhash.xxh3_128_digest(b, seed) for b in blocks]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(prints, pa.binary()), pa.array(blocks, pa.binary())], names=["print", "block"]
                )

    return docs.select("text").mapInArrow(run, "print binary, block binary").distinct()


def _named(things: DataFrame, by: list[str | Column]) -> DataFrame:
    """Distinct rows with an integer ``name`` each, by sorted position within
    their partition; the saved copy fixes the names for all later readers."""
    return things.sortWithinPartitions(*by).withColumn("name", F.monotonically_increasing_id())


def _block_names(docs: DataFrame, size: int) -> tuple[DataFrame, int]:
    """Names by fingerprint, and the seed under which no two distinct blocks
    share a fingerprint."""
    seed = 0
    while True:
        names = saved(_named(_distinct_blocks(docs, size, seed), ["block"]).select("print", "name"), "block-names")
        if names.groupBy("print").count().filter("count > 1").isEmpty():
            return names, seed
        seed += 1


def copies(df: DataFrame, id_column: str = "doc_id", text: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Which rows have equal texts, up to runs of ASCII white space.

    Returns per row ``id_column``, ``keep_id`` (the smallest id of its group),
    ``group_size``, ``kept`` and ``text_sha256`` of the normalised text.  A null text
    is an empty one.  Rows repeating an id count as rows of their own and share
    ``kept``.  Rows without an id are kept only where no equal text has one;
    ``keep_id`` is then null.
    """
    docs = df.select(df[id_column].cast("bigint").alias("id"), df[text].alias("text"))
    names, seed = _block_names(docs, block_bytes)
    texts = saved(
        _texts(docs, block_bytes, seed).withColumn("id", F.coalesce("id", F.lit(_NO_ID))), "block-texts"
    )
    short = texts.filter("size(prints) = 1").select("id", "sha", F.col("prints")[0].alias("print"))
    short = short.join(names, "print").select("id", "sha", F.lit(0).alias("level"), "name")

    # An id may repeat with another text, so a text is known by both columns.
    long = texts.filter("size(prints) > 1").distinct()
    most = long.agg(F.max(F.size("prints"))).first()[0] or 1
    level = (
        long.select("id", "sha", F.posexplode("prints").alias("pos", "print"))
        .join(names, "print")
        .select("id", "sha", "pos", "name")
    )
    while most > 1:
        odd = F.col("pos") % 2 == 1
        pairs = saved(
            level.groupBy("id", "sha", F.expr("pos div 2").cast("int").alias("pos")).agg(
                F.max(F.when(~odd, F.col("name"))).alias("left"),
                F.coalesce(F.max(F.when(odd, F.col("name"))), F.lit(_NOTHING)).alias("right"),
            ),
            "block-pairs",
        )
        named = saved(_named(pairs.select("left", "right").distinct(), ["left", "right"]), "pair-names")
        level = pairs.join(named, ["left", "right"]).select("id", "sha", "pos", "name")
        most = (most + 1) // 2
    long_names = level.select("id", "sha", F.lit(1).alias("level"), "name")
    rows = texts.filter("size(prints) > 1").select("id", "sha").join(long_names, ["id", "sha"])
    named_texts = saved(short.unionByName(rows), "text-names")

    groups = named_texts.groupBy("level", "name").agg(
        F.min(F.when(F.col("id") != _NO_ID, F.col("id"))).alias("keep_id"), F.count("*").alias("group_size")
    )
    real = F.when(F.col("id") != _NO_ID, F.col("id"))
    return named_texts.join(groups, ["level", "name"]).select(
        real.alias(id_column),
        "keep_id",
        "group_size",
        real.eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"),
    )
