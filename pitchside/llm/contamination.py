"""Benchmark text found in training documents, by a broadcast set of word n-grams.

Words are compared without case (A-Z only) and punctuation.  Each benchmark item
gives its windows of ``n`` words; an item of fewer words is one window.  A
document's windows are looked up by a rolling hash and each hit is verified word
by word, so a hash collision can't mark clean text.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.llm.common import append_columns, utf8_bytes

WINDOW = 13
#: Benchmark text in one broadcast set; a larger benchmark takes several passes.
BLOCK_BYTES = 16 << 20
#: A document is contaminated if at least this share of its words is hit.
SHARE = 0.05

#: ASCII bytes to the byte that stands for them: letters in lower case, digits
#: and every byte of other characters stay, all else separates words.
_FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256)
)
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_BASE = 0x9E3779B97F4A7C15


def words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_FOLD).split()


class _Powers:
    """Powers of an odd base and of its inverse modulo 2^64, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.up):
            size = 1 << (n - 1).bit_length()
            steps = [np.full(size, b, np.uint64) for b in (_BASE, pow(_BASE, -1, 1 << 64))]
            for s in steps:
                s[0] = 1
            self.up, self.down = (np.multiply.accumulate(s) for s in steps)
        return self.up[:n], self.down[:n]


class NgramSet:
    """The windows of some benchmark items, ready to be found in documents."""

    def __init__(self, items: list[tuple[int, bytes]], n: int = WINDOW) -> None:
        self.ids: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[int]] = defaultdict(set)
        for item, text in items:
            seq = [self.ids.setdefault(w, len(self.ids) + 1) for w in words(text)]
            for i in range(max(1, len(seq) - n + 1) if seq else 0):
                owners[tuple(seq[i : i + n])].add(item)
        by_length: dict[int, list[tuple[int, ...]]] = defaultdict(list)
        for gram in owners:
            by_length[len(gram)].append(gram)
        self.tables = []
        powers = _Powers()
        for length, grams in sorted(by_length.items()):
            table = np.array(grams, np.uint64)
            keys = (table * powers.upto(length)[0]).sum(axis=1, dtype=np.uint64)
            order = np.argsort(keys, kind="stable")
            self.tables.append((length, keys[order], table[order], [sorted(owners[grams[i]]) for i in order]))

    def find(self, text: list[bytes], powers: _Powers) -> list[tuple[int, int, list[int]]]:
        """(first word, number of words, items) of each window in ``text``."""
        seq = np.fromiter(map(self.ids.get, text, repeat(0)), np.uint64, len(text))
        if not seq.any():
            return []
        up, down = powers.upto(len(seq) + 1)
        sums = np.zeros(len(seq) + 1, np.uint64)
        np.cumsum(seq * up[:-1], out=sums[1:])
        found = []
        for length, keys, table, owners in self.tables:
            if length > len(seq):
                break
            hashed = (sums[length:] - sums[:-length]) * down[: len(seq) - length + 1]
            at = np.searchsorted(keys, hashed)
            at[at == len(keys)] = 0
            for i in np.flatnonzero(keys[at] == hashed).tolist():
                # Different windows may share a key; they are then neighbours.
                k = int(at[i])
                while k < len(keys) and keys[k] == hashed[i]:
                    if (table[k] == seq[i : i + length]).all():
                        found.append((i, length, owners[k]))
                        break
                    k += 1
        return found


def _item_blocks(benchmark: DataFrame, item_id: str, text: str, block_bytes: int) -> list[DataFrame]:
    items = benchmark.select(benchmark[item_id].cast("bigint").alias("item"), benchmark[text].alias("text"))
    items = items.filter("item is not null and text is not null").distinct()
    total = items.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    blocks = max(1, math.ceil(2 * total / block_bytes)) if total > block_bytes else 1
    part = F.pmod(F.xxhash64("item", "text"), F.lit(blocks))
    return [items.filter(part == b) for b in range(blocks)]


def _runs(marked: np.ndarray) -> list[dict[str, int]]:
    """The maximal runs of true values."""
    edges = np.flatnonzero(np.diff(marked, prepend=False, append=False))
    return [{"first": a, "words": b - a} for a, b in edges.reshape(-1, 2).tolist()]


def find_benchmark(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    n: int = WINDOW,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """``docs`` with what they share with ``benchmark``.

    Adds ``n_words``, ``n_hit`` (words inside any shared window), ``items`` (ids of the
    items found, sorted) and ``hits`` (the maximal runs of hit words: first word, number
    of words); columns of these names are replaced.  Null and wordless texts
    have no words and no hits.  Benchmark rows without id or text are skipped.

    The benchmark is broadcast in blocks of about ``block_bytes`` of text; the
    documents are scanned once per block.
    """
    sc = docs.sparkSession.sparkContext
    run = pa.struct([("first", pa.int32()), ("words", pa.int32())])
    fields = [
        ("n_words", "bigint", pa.int64()),
        ("n_hit", "bigint", pa.int64()),
        ("items", "array<bigint>", pa.list_(pa.int64())),
        ("hits", "array<struct<first:int,words:int>>", pa.list_(run)),
    ]
    out = docs
    for number, block in enumerate(_item_blocks(benchmark, item_id, item_text, block_bytes)):
        grams = sc.broadcast(NgramSet([(r.item, r.text.encode()) for r in block.toLocalIterator()], n))

        def scanner(grams=grams, first=number == 0):
            powers = _Powers()

            def scan(part: pa.RecordBatch) -> list[list]:
                rows = []
                for i, t in enumerate(utf8_bytes(part.column(text))):
                    seq = words(t)
                    marked = np.zeros(len(seq), bool)
                    items: set[int] = set()
                    if not first:  # what the blocks before have found
                        items.update(part.column("items")[i].as_py())
                        for hit in part.column("hits")[i].as_py():
                            marked[hit["first"] : hit["first"] + hit["words"]] = True
                    for at, length, owners in grams.value.find(seq, powers):
                        marked[at : at + length] = True
                        items.update(owners)
                    rows.append((len(seq), int(marked.sum()), sorted(items), _runs(marked)))
                return [list(column) for column in zip(*rows, strict=True)]

            return scan

        out = append_columns(out, text, fields, scanner)
    return out


def is_contaminated(share: float = SHARE) -> Column:
    """Whether a row of ``find_benchmark`` has hits in at least ``share`` of its words."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") >= F.col("n_words") * F.lit(share))


def without_hits(df: DataFrame, text: str = "text") -> DataFrame:
    """``find_benchmark`` rows with the hit words cut out of ``text``, which is
    otherwise unchanged.  A cut reaches from the first byte of its first word to
    the last byte of its last."""

    def cutter():
        def cut(part: pa.RecordBatch) -> list[list]:
            out = []
            for raw, hits in zip(utf8_bytes(part.column(text)), part.column("hits").to_pylist(), strict=True):
                if hits:
                    at = [m.span() for m in _WORD.finditer(raw)]
                    kept, end = [], 0
                    for hit in hits:
                        kept.append(raw[end : at[hit["first"]][0]])
                        end = at[hit["first"] + hit["words"] - 1][1]
                    raw = b"".join([*kept, raw[end:]])
                out.append(None if raw is None else raw.decode())
            return [out]

        return cut

    return append_columns(df, text, [(text, "string", pa.string())], cutter)
