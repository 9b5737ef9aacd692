"""Token counts with a cache keyed by digests of content and tokenizer."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm.common import append_columns, unused
from pitchside.llm.word_pieces import ChunkValues

CACHE_SCHEMA = "content binary, tokenizer string, n_tokens bigint"


class Counter:
    """Counts tokens as the library of a vocabulary file does: ``tokenizers`` for .json,
    ``sentencepiece`` for .model."""

    def __init__(self, file: str) -> None:
        with open(file, "rb") as f:
            self.model = f.read()
        self.kind = os.path.splitext(file)[1]
        if self.kind not in (".json", ".model"):
            raise ValueError(f"{file} is neither a .json nor a .model vocabulary")
        self.digest = hashlib.sha256(self.model).hexdigest()
        self._count: Callable[[str], int] | None = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_count": None}

    def _load(self) -> Callable[[str], int]:
        if self.kind == ".model":
            from sentencepiece import SentencePieceProcessor

            pieces = SentencePieceProcessor(model_proto=self.model)
            return lambda text: len(pieces.encode(text))
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(self.model.decode())
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def whole(text: str) -> int:
            return len(tokenizer.encode(text, add_special_tokens=False).ids)

        split = tokenizer.pre_tokenizer
        if tokenizer.normalizer or "ByteLevel" not in repr(split) or split.add_prefix_space or not split.use_regex:
            return whole
        chunks = ChunkValues(whole)  # words are merged on their own, so their counts add up
        return lambda text: sum(chunks.of(text, sum))

    def count(self, text: str) -> int:
        if self._count is None:
            self._count = self._load()
        return self._count(text)


def read_cache(spark: SparkSession, path: str) -> DataFrame:
    """The counts stored in ``path``; none if nothing is stored there yet."""
    try:
        return spark.read.schema(CACHE_SCHEMA).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], CACHE_SCHEMA)


def count_tokens(df: DataFrame, vocabulary: str, cache: str, text: str = "text", column: str = "n_tokens") -> DataFrame:
    """``df`` with the number of tokens of ``text``, encoding only texts that ``cache`` lacks.

    ``cache`` is a folder of Parquet files with one row per SHA-256 of the content and of
    the vocabulary file.  Each distinct missing text is encoded once and its count is
    appended.  Null counts as the empty text, the only change made to content: any
    other would change counts.  No begin, end or padding tokens are added.  If two runs
    append the same text at once, both rows say the same and one is used.
    """
    spark = df.sparkSession
    counter = Counter(vocabulary)
    shared = spark.sparkContext.broadcast(counter)

    def content(name: str):
        return F.unhex(F.sha2(F.coalesce(F.col(name), F.lit("")).cast("binary"), 256))

    stored = read_cache(spark, cache).filter(F.col("tokenizer") == counter.digest)
    texts = df.select(F.coalesce(df[text], F.lit("")).alias("text")).withColumn("content", content("text"))
    missing = texts.dropDuplicates(["content"]).join(stored, "content", "left_anti")

    def counting():
        own = shared.value
        return lambda part: [[own.count(t.as_py()) for t in part.column("text")]]

    counted = append_columns(missing, "text", [("n_tokens", "bigint", pa.int64())], counting)
    counted.select("content", F.lit(counter.digest).alias("tokenizer"), "n_tokens").write.mode("append").parquet(cache)

    known = read_cache(spark, cache).filter(F.col("tokenizer") == counter.digest)
    (digest,) = unused(df, "content")
    known = known.groupBy(F.col("content").alias(digest)).agg(F.max("n_tokens").alias(column))
    return df.drop(column).withColumn(digest, content(text)).join(known, digest).drop(digest)
