"""A corpus from raw documents to token ids, in five stages.

Each stage takes the documents that the one before kept, and the folder of tables for what else it needs.
All but the last return documents with the columns they came with.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm import boilerplate, bpe, contamination, similar, toxicity
from pitchside.llm.common import saved
from pitchside.llm.queries import VOCABULARY, held_out
from pitchside.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model of the labels does not find toxic."""
    labels = read_table(spark, sf_dir, "labels").filter(~held_out())
    scored = toxicity.score(docs, toxicity.fit(docs, labels), column="toxic_score")
    return scored.filter(F.col("toxic_score") < toxicity.THRESHOLD).select(*docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that several sites carry; those with nothing else go."""
    cut = boilerplate.cut_boilerplate(docs)
    cut = cut.filter((F.col("n_cut") == 0) | (F.trim("text") != ""))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(F.col("n_cut") == 0, F.col("n_chars")).otherwise(F.length("text")))
    return cut.select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of similar ones: that with the smallest id."""
    groups = similar.similar_groups(docs)
    extra = groups.filter("doc_id != component_id").select("doc_id").distinct()
    return docs.join(extra, "doc_id", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that do not repeat benchmark items."""
    found = contamination.find_benchmark(docs, read_table(spark, sf_dir, "benchmark"))
    return found.filter(~contamination.is_contaminated()).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as token ids, each checked to decode to its text."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    coded = bpe.encode_checked(docs.select("doc_id", "text"), file)
    return coded.select(
        "doc_id",
        "tokens",
        (F.octet_length("tokens") / 4).cast("bigint").alias("n_tokens"),
        "decodes",
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_boilerplate),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; each stage's result is written before the next reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), "corpus-" + name.replace(" ", "-"))
    return docs
