"""Documents with similar sets of word n-grams: an exact Jaccard join by prefix filtering.

All n-grams have one global order, rare ones first.  Two similar sets must share an n-gram in their
first few (their prefixes), so only prefixes are joined.  Length, positional and suffix filters discard
most pairs before their sets are compared, once per pair.

Equal sets are one class, and a class is compared by its smallest id.  In each group of classes that share an n-gram,
all are first compared with one hub; the others are then only compared across the components found so
far.  Groups of near copies thereby cost about one comparison per copy, and no link between components is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from pitchside.llm.common import free_memory, saved, slices, utf8_bytes
from pitchside.llm.components import components
from pitchside.session import use_small_batches

#: n-grams whose frequency is known to the order; the others count as rare.
FREQUENT = 1 << 17
#: n-grams counted together by a task, and the least count there that is passed on.
COUNTED, LEAST_COUNT = 1 << 20, 4
#: Parts that the suffix filter cuts a set into, first for the join and then for the pairs that it finds.
PARTS, FINE_PARTS = 32, 256
#: Bits of the filter that spares making sets which nobody compares (16 MB).
FILTER_BITS = 1 << 27
#: Word digests remembered by a task; the table is emptied when it is full.
WORDS = 150_000


class _Digests(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= WORDS:
            self.clear()
        self[word] = found = xxhash.xxh3_64_intdigest(word)
        return found


class Shingles:
    """The set of a text's n-grams, as sorted 64-bit digests.  Words are separated by ASCII white
    space and compared without case (A-Z only); a text of fewer than ``n`` words is one n-gram."""

    def __init__(self, n: int) -> None:
        self.n = n
        self.digests = _Digests()

    def __call__(self, text: bytes | None) -> np.ndarray:
        seq = (text or b"").lower().split()
        if not seq:
            return np.empty(0, np.int64)
        one = np.fromiter(map(self.digests.__getitem__, seq), np.uint64, len(seq))
        n = min(self.n, len(seq))
        mixed = np.full(len(seq) - n + 1, n, np.uint64)
        for i in range(n):
            mixed = (mixed ^ one[i : len(seq) - n + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(32)
        return np.unique(mixed.view(np.int64))


def _id_filter(ids: DataFrame) -> np.ndarray:
    """A bit per hash value of the ids: ``FILTER_BITS`` in all, however many ids there are."""
    bit = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS)) + 1
    rows = ids.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")
    )
    found = np.zeros(FILTER_BITS // 8, np.uint8)
    for r in rows.toLocalIterator():
        start = (r.bucket - 1) * len(r.bits)
        found[start : start + len(r.bits)] = np.frombuffer(r.bits, np.uint8)
    return found


def _over_texts(
    docs: DataFrame, n: int, name: str, schema: str, make: Callable, ids: DataFrame | None = None
) -> DataFrame:
    """What ``make()(ids, shingles, texts)`` yields per slice of rows and, with texts of None, at a task's end, saved.

    With ``ids``, only for rows whose id is there, and perhaps for a few more, without moving any text.
    """
    bits = None if ids is None else docs.sparkSession.sparkContext.broadcast(_id_filter(ids))
    if bits is not None:
        docs = docs.filter("id is not null").withColumn("bit", F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of, step = Shingles(n), make()
        for batch in batches:
            if bits is not None:
                bit = batch.column("bit").to_numpy()
                passed = (bits.value[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1
                batch = batch.filter(pa.array(passed.astype(bool)))
            for part in slices(batch, "text"):
                yield from step(part.column("id").to_pylist(), of, utf8_bytes(part.column("text")))
        yield from step([], of, None)
        free_memory()

    use_small_batches(docs.sparkSession)
    found = saved(docs.mapInArrow(run, schema), name)
    if bits is not None:
        bits.destroy()
    return found


def _fine_parts(s: np.ndarray) -> bytes | None:
    """How many n-grams are in each of ``FINE_PARTS`` parts of a set, a byte each; none for sets too large for that."""
    counts = np.bincount(s & (FINE_PARTS - 1), minlength=FINE_PARTS)
    return counts.astype(np.uint8).tobytes() if counts.max() < 256 else None


def _set_rows(docs: DataFrame, n: int) -> DataFrame:
    """Per document: size, digest and both kinds of parts of its set.  Also rows (ngram, seen) of n-grams frequent in a task."""

    def make():
        held: list[np.ndarray] = []

        def frequent() -> pa.RecordBatch:
            grams, counts = np.unique(np.concatenate([*held, np.empty(0, np.int64)]), return_counts=True)
            held.clear()
            often = counts >= LEAST_COUNT
            k = int(often.sum())
            none = [pa.nulls(k, t) for t in (pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int32()), pa.binary())]
            return pa.RecordBatch.from_arrays([*none, pa.array(grams[often]), pa.array(counts[often])], names=names)

        def step(ids, of, texts):
            if texts is None:
                yield frequent()
                return
            sets = [of(t) for t in texts]
            held.extend(sets)
            digests = [xxhash.xxh3_128_digest(s.tobytes()) for s in sets]
            parts = [np.bincount(s & (PARTS - 1), minlength=PARTS).tolist() for s in sets]
            k = len(ids)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(ids, pa.int64()),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(digests, pa.binary()),
                    pa.array(parts, pa.list_(pa.int32())),
                    pa.array(map(_fine_parts, sets), pa.binary()),
                    pa.nulls(k, pa.int64()),
                    pa.nulls(k, pa.int64()),
                ],
                names=names,
            )
            if sum(map(len, held)) > COUNTED:
                yield frequent()

        return step

    schema = "id bigint, n bigint, digest binary, parts array<int>, fine binary, ngram bigint, seen bigint"
    names = ["id", "n", "digest", "parts", "fine", "ngram", "seen"]
    return _over_texts(docs, n, "set-rows", schema, make)


def _prefixes(
    docs: DataFrame, ids: DataFrame, n: int, percent: int, frequent: tuple[np.ndarray, np.ndarray]
) -> DataFrame:
    """Per document in ``ids``, the n-grams of its prefix in order; the first ``rare`` are not frequent."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def make():
        known, counts = shared.value

        def prefix(s: np.ndarray) -> tuple[np.ndarray, int]:
            size = len(s) - (len(s) * percent + 99) // 100 + 1
            if len(known):
                at = np.minimum(np.searchsorted(known, s), len(known) - 1)
                often = known[at] == s
                last = s[often]
                rare = s[~often]
                if len(rare) < size:
                    last = last[np.lexsort((last, counts[at[often]]))]
                    return np.concatenate([rare, last])[:size], len(rare)
                return rare[:size], size
            return s[:size], size

        def step(ids, of, texts):
            rows = [(i, len(s), *prefix(s)) for i, s in zip(ids, map(of, texts or ()), strict=True) if len(s)]
            if rows:
                ids, sizes, grams, rare = zip(*rows, strict=True)
                ends = np.cumsum([0, *map(len, grams)])
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(grams)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), lists, pa.array(rare, pa.int64())],
                    names=["id", "n", "ngrams", "rare"],
                )

        return step

    found = _over_texts(docs, n, "prefixes", "id bigint, n bigint, ngrams array<bigint>, rare bigint", make, ids)
    shared.destroy()
    return found


def _needed(n1: Column, n2: Column, percent: int) -> Column:
    """The least overlap of similar sets of these sizes."""
    return F.ceil((n1 + n2) * percent / F.lit(100 + percent))


def _possible(percent: int) -> Column:
    """Length and positional filter of two prefix entries a and b for the same n-gram.

    ``before`` counts the earlier n-grams that any other class has too; only these may be common.
    """
    n1, n2 = F.col("a.n"), F.col("b.n")
    before = F.least("a.before", "b.before")
    after = F.least(n1 - F.col("a.at"), n2 - F.col("b.at"))
    similar_length = F.least(n1, n2) * 100 >= F.greatest(n1, n2) * percent
    return similar_length & (before + after >= _needed(n1, n2, percent))


def _suffixes(percent: int) -> Column:
    """Suffix filter: both sets are cut at the same places, and no part has more in common than its smaller side."""
    least = F.zip_with("a.parts", "b.parts", lambda x, y: F.least(x, y))
    most = F.aggregate(least, F.lit(0), lambda total, x: total + x)
    return most >= _needed(F.col("a.n"), F.col("b.n"), percent)


def _share_enough(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The suffix filter once more, on the fine parts of pairs (u, v, needed, fine_u, fine_v)."""
    for batch in batches:
        a, b = (batch.column(name) for name in ("fine_u", "fine_v"))
        unknown = pc.or_(pc.is_null(a), pc.is_null(b)).to_numpy(zero_copy_only=False)
        none = bytes(FINE_PARTS)
        a, b = (
            np.frombuffer(b"".join(x or none for x in side.to_pylist()), np.uint8).reshape(-1, FINE_PARTS) for side in (a, b)
        )
        enough = np.minimum(a, b).sum(axis=1, dtype=np.int64) >= batch.column("needed").to_numpy()
        yield batch.select(["u", "v", "needed"]).filter(pa.array(enough | unknown))


class _Verifier:
    """Compares pairs of classes by their whole sets."""

    def __init__(self, docs: DataFrame, classes: DataFrame, n: int, percent: int) -> None:
        self.docs, self.classes, self.n, self.percent = docs, classes, n, percent

    def _sets(self, ids: DataFrame) -> DataFrame:
        def make():
            def step(ids, of, texts):
                if ids:
                    sets = [of(t) for t in texts]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids, pa.int64()), pa.array(sets, pa.list_(pa.int64()))], names=["id", "ngrams"]
                    )

            return step

        return _over_texts(self.docs, self.n, "sets", "id bigint, ngrams array<bigint>", make, ids)

    def links(self, pairs: DataFrame) -> DataFrame:
        """The similar ones of distinct ``pairs`` (u, v)."""
        a, b = self.classes.alias("a"), self.classes.alias("b")
        pairs = pairs.join(a, F.col("u") == F.col("a.id")).join(b, F.col("v") == F.col("b.id"))
        needed = _needed(F.col("a.n"), F.col("b.n"), self.percent).alias("needed")
        parts = F.col("a.fine").alias("fine_u"), F.col("b.fine").alias("fine_v")
        pairs = pairs.filter(_suffixes(self.percent)).select("u", "v", needed, *parts)
        pairs = saved(pairs.mapInArrow(_share_enough, "u bigint, v bigint, needed bigint"), "pairs")
        ids = pairs.select(F.explode(F.array("u", "v")).alias("id")).distinct()
        sets = self._sets(ids)
        for end in ("u", "v"):
            pairs = pairs.join(sets.withColumnsRenamed({"id": end, "ngrams": f"set_{end}"}), end)
        common = F.size(F.array_intersect("set_u", "set_v"))
        return saved(pairs.filter(common >= F.col("needed")).select("u", "v"), "links")


def _pairs(joined: DataFrame) -> DataFrame:
    return joined.select(F.least("a.id", "b.id").alias("u"), F.greatest("a.id", "b.id").alias("v")).distinct()


def similar_groups(
    df: DataFrame, n: int = 5, percent: int = 80, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The groups of documents linked by a Jaccard similarity of at least ``percent`` of their word n-grams.

    Returns per row ``id_column``, ``n_shingles`` (distinct n-grams) and ``component_id``, the smallest id that
    links lead to, itself included.  Null and wordless texts have no n-grams and are linked with
    nothing.  Rows that repeat an id are one document with several texts, linked by any of them.  Rows without
    an id are linked with nothing and have no component.
    """
    docs = df.select(df[id_column].cast("bigint").alias("id"), df[text].alias("text"))
    rows = _set_rows(docs, n)
    texts = rows.filter("ngram is null")
    top = rows.filter("ngram is not null").groupBy("ngram").agg(F.sum("seen").alias("seen"))
    top = top.orderBy(F.desc("seen"), "ngram").limit(FREQUENT).toPandas().sort_values("ngram")
    frequent = top["ngram"].to_numpy(np.int64), top["seen"].to_numpy(np.int64)

    real = texts.filter("n > 0 and id is not null")
    classes = saved(
        real.groupBy("digest", "n").agg(
            F.min("id").alias("id"), F.first("parts").alias("parts"), F.first("fine").alias("fine")
        ),
        "classes",
    )
    prefixes = _prefixes(docs, classes.select("id"), n, percent, frequent)
    entries = prefixes.select(
        "id", "n", "rare", F.posexplode("ngrams").alias("at", "ngram")
    )
    # The hub is the class that has the n-gram first: with the fewest rarer ones of its own, it is the likely original.
    hub = F.min(F.struct("at", "id", "n"))
    group = Window.partitionBy("ngram")
    rare = entries.filter("at < rare").withColumns({"others": F.count("*").over(group), "hub": hub.over(group)})
    frequent_ones = entries.filter("at >= rare")
    frequent_ones = frequent_ones.join(frequent_ones.groupBy("ngram").agg(hub.alias("hub")), "ngram")
    shared = rare.filter("others > 1").drop("others", "rare").unionByName(frequent_ones.drop("rare"))
    shared = shared.join(classes.select("id"), "id", "left_semi")
    order = Window.partitionBy("id").orderBy("at")
    shared = shared.withColumns({"before": F.row_number().over(order) - 1, "previous": F.lag("ngram").over(order)})
    shared = saved(shared, "shared")

    verifier = _Verifier(docs, classes, n, percent)
    spokes = shared.filter("id != hub.id").select(
        F.struct("id", "n", "at", "before").alias("a"), F.expr("struct(hub.*, hub.at as before)").alias("b")
    )
    tried = saved(_pairs(spokes.filter(_possible(percent))), "hub-pairs")
    links = verifier.links(tried)
    known = components(links)

    hub_known = known.select(F.col("id").alias("hub_id"), F.col("component").alias("hub_component"))
    named = shared.withColumn("hub_id", F.col("hub.id")).drop("hub").join(known, "id", "left")
    named = named.join(hub_known, "hub_id", "left").withColumn("component", F.coalesce("component", "id"))
    outside = F.col("component") != F.coalesce("hub_component", "hub_id")
    named = saved(named.withColumn("outside", outside).drop("hub_id", "hub_component"), "named")
    mixed = named.filter("outside").select("ngram").distinct()
    mixed = named.join(mixed, "ngram", "left_semi").join(classes.select("id", "parts"), "id")
    mixed = saved(mixed, "mixed")
    # A pair that also shares the n-gram before this one has been met there.
    first = F.expr("a.component != b.component and not coalesce(a.previous = b.previous, false)")
    across = mixed.filter("outside").alias("a").join(
        mixed.alias("b"), (F.col("a.ngram") == F.col("b.ngram")) & first & _possible(percent) & _suffixes(percent)
    )
    rest = _pairs(across).join(tried, ["u", "v"], "left_anti")
    found = components(links.unionByName(verifier.links(saved(rest, "other-pairs"))))

    members = texts.join(
        classes.select("digest", "n", F.col("id").alias("class")), ["digest", "n"], "left"
    ).join(found.withColumnRenamed("id", "class"), "class", "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "class", "id"))
    return members.select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"), component.alias("component_id"))
