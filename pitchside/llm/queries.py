"""Ready-made jobs over a folder of text tables, one Parquet table each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm import (
    boilerplate,
    bpe,
    contamination,
    exact_copies,
    periodic_runs,
    shards,
    similar,
    site_style,
    token_counts,
    toxicity,
    url_rules,
)
from pitchside.session import new_run_dir
from pitchside.sources.tables import read_table

SHARDS = 16
#: Documents with more tokens do not fit a short context.
TOKEN_LIMIT = 512
VOCABULARY = "byte_bpe_50k.json"
#: The list of sites that are wanted or not, kept by hand.
SITE_RULES = [
    url_rules.Rule("com", "/", url_rules.ALLOW),
    url_rules.Rule("example.com", "/en/", url_rules.BLOCK),
    url_rules.Rule("www.example.com", "/en/", url_rules.ALLOW),
    url_rules.Rule("net", "/es/", url_rules.BLOCK),
    url_rules.Rule("net", "/fr/", url_rules.BLOCK),
]


def _vocabulary(folder: str | None) -> str:
    """The vocabulary file in ``folder``, or in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def text_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are copies of others, and which one of each group stays."""
    return exact_copies.copies(read_table(spark, folder, "documents"))


def output_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document is written among 16 shards, and where it would be among 17."""
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    docs = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32")
    )
    placed = shards.place(docs, ["doc_id"], [1.0] * SHARDS, spread=["text_crc32"], grown=1.0)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("key").alias("law"),
        "shard",
        F.col("slot").cast("bigint").alias("slot"),
        "grown_shard",
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which documents are spoilt by it."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = contamination.find_benchmark(docs, read_table(spark, folder, "benchmark"))
    names = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
        contamination.is_contaminated().alias("contaminated"),
    )


def token_round_trip(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document as token ids and back, as digests that show whether either changed."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    file = _vocabulary(tokenizers)
    coded = bpe.decode(bpe.encode(docs, file).drop("text"), file)
    return coded.select(
        "doc_id",
        (F.octet_length("tokens") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2(F.encode("text", "UTF-8"), 256).alias("decoded_sha256"),
    )


def document_tokens(
    spark: SparkSession, folder: str, tokenizers: str | None = None, cache: str | None = None
) -> DataFrame:
    """The length of every document in bytes and tokens.  ``cache`` keeps counts for later runs."""
    # Sizes are taken first, so that the texts need not follow the counts through a join.
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes")
    docs = read_table(spark, folder, "documents").select("doc_id", "text", size)
    cache = cache or new_run_dir(spark, "token-counts")
    counted = token_counts.count_tokens(docs, _vocabulary(tokenizers), cache)
    return counted.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed third of all ids, whose labels no model sees."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learned from the labels of those not held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.fit(docs, read_table(spark, folder, "labels").filter(~held_out()))
    scored = toxicity.score(docs, model)
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that several sites carry."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    return boilerplate.cut_boilerplate(docs).select("doc_id", "source", "n_cut", "text")


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    text = site_style.extract_text(pages)
    return text.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word n-grams."""
    return similar.similar_groups(read_table(spark, folder, "documents"), n=4, percent=85)


def run_digests(docs: DataFrame) -> DataFrame:
    """The periodic runs of every document: their number, the longest one, and digests of all of them and of the
    text without the repeats."""
    marked = periodic_runs.mark_runs(docs.select("doc_id", "text"))
    longest = F.array_min(
        F.transform("runs", lambda r: F.struct((-r["length"]).alias("l"), r["start"].alias("s"), r["period"].alias("p")))
    )
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return marked.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        longest["s"].alias("start"),
        (-longest["l"]).alias("length"),
        longest["p"].alias("period"),
        F.floor(-1000 * longest["l"] / longest["p"]).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which web pages may be used, judged by their URL."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, SITE_RULES).select("page_id", "host", "path", "rule", "verdict")
