"""Wire formats: raw post messages, search responses and enriched mention messages.

Every decoder declares its schema up front and reads dirty input without
failing: a field that is missing or not of its form becomes null on its own,
and a value that is not a JSON object gives a row of nulls.  Encoders write the
same formats back, so encode then decode is the identity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchside.functions.times import iso_millis, parse_iso_utc, utc_date

# Ids are read as text, so that quoted and bare numbers both arrive, then
# checked to be 1 to 19 decimal digits before the cast.
ID_FORM = r"^[0-9]{1,19}$"
# A stored word count is an integer written as decimal digits.
COUNT_FORM = r"^-?[0-9]{1,10}$"

# Fields read as variants keep their JSON type, and one of a wrong type spoils no other field.
RAW_POST = T.StructType(
    [
        T.StructField("created_at", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("text", T.VariantType()),
    ]
)

SEARCH_BODY = T.StructType(
    [
        T.StructField("data", T.VariantType()),
        T.StructField(
            "meta",
            T.StructType(
                [
                    T.StructField("newest_id", T.StringType()),
                    T.StructField("oldest_id", T.StringType()),
                    T.StructField("result_count", T.StringType()),
                ]
            ),
        ),
    ]
)

WIRE_MENTION = T.StructType(
    [
        T.StructField("created_at", T.StringType()),
        T.StructField("tweet_id", T.StringType()),
        T.StructField("words_count", T.VariantType()),
        T.StructField("contexts", T.VariantType()),
        T.StructField("team", T.StringType()),
    ]
)

# Write nulls as JSON null instead of dropping the key.
_JSON_OUT = {"ignoreNullFields": "false"}
# Only what the JSON standard allows is accepted.
_JSON_IN = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# A parser stops at the end of the first value.  Each value is therefore read as a list in which this field
# follows it, which is found only if nothing else stands behind the value.
_END = "end of value"


def read_json(value: Column | str, schema: T.StructType) -> Column:
    """A string as JSON, for ``json_object``.  Dirty input gives null instead of a failure."""
    marked = T.StructType([*schema.fields, T.StructField(_END, T.BooleanType())])
    text = F.concat(F.lit("["), _c(value), F.lit(f',{{"{_END}":true}}]'))
    return F.from_json(text, T.ArrayType(marked), _JSON_IN)


def json_object(read: Column) -> Column:
    """What ``read_json`` read, if it is one JSON object and nothing else; else null."""
    return F.when((F.size(read) == 2) & F.get(read, F.lit(1))[_END], F.get(read, F.lit(0)))


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_text(value: Column | str) -> Column:
    """A message value (binary or string) as a UTF-8 string."""
    return _c(value).cast("string")


def parse_id(s: Column | str) -> Column:
    """Decimal digits (from a quoted or bare JSON number) as decimal(19,0); else null."""
    c = _c(s)
    return F.when(c.rlike(ID_FORM), c.try_cast("decimal(19,0)"))


def parse_count(s: Column | str) -> Column:
    """A stored count string as int; null when it is not an integer string."""
    c = _c(s)
    return F.when(c.rlike(COUNT_FORM), c.try_cast("int"))


def _text(v: Column) -> Column:
    """A variant as text if it is a JSON string; else null."""
    return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))


def _elements(v: Column) -> Column:
    """The elements of a variant that is a JSON array; else null."""
    return F.try_variant_get(v, "$", "array<variant>")


def _post_fields(p: Column) -> list[Column]:
    return [
        parse_iso_utc(p["created_at"]).alias("created_at"),
        parse_id(p["id"]).alias("id"),
        _text(p["text"]).alias("text"),
    ]


def page_posts(body: Column) -> Column:
    """The posts of a parsed search response: an array of (id, created_at, text), one per element of
    its data, whatever the element is."""
    return F.transform(
        _elements(body["data"]),
        lambda p: F.struct(
            parse_id(F.try_variant_get(p, "$.id", "string")).alias("id"),
            parse_iso_utc(F.try_variant_get(p, "$.created_at", "string")).alias("created_at"),
            _text(F.try_variant_get(p, "$.text", "variant")).alias("text"),
        ),
    )


def decode_posts(messages: DataFrame, value: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Raw post messages to (keep..., created_at, id decimal(19,0), text).

    One row per message; other JSON fields are ignored.  ``parsed`` is added
    too: false when the value is not a JSON object.
    """
    keep = keep or []
    staged = messages.select(*keep, read_json(as_text(value), RAW_POST).alias("__p"))
    post = json_object(F.col("__p"))
    return staged.select(*keep, *_post_fields(post), post.isNotNull().alias("parsed"))


def encode_post(created_at: Column | str, id_: Column | str, text: Column | str) -> Column:
    """One raw post message: created_at with milliseconds and 'Z', id as a string
    of digits, text (null written as JSON null)."""
    return F.to_json(
        F.struct(
            iso_millis(_c(created_at)).alias("created_at"),
            _c(id_).cast("decimal(19,0)").cast("string").alias("id"),
            _c(text).alias("text"),
        ),
        _JSON_OUT,
    )


def validation_status(parsed: DataFrame) -> Column:
    """The first applicable class of a decoded raw message."""
    return (
        F.when(~F.col("parsed"), "unparseable")
        .when(F.col("text").isNull(), "no_text")
        .when(F.col("id").isNull(), "bad_id")
        .when(F.col("created_at").isNull(), "bad_time")
        .otherwise("ok")
    )


def classify_raw(messages: DataFrame) -> DataFrame:
    """(partition, offset, value, status) for every raw message."""
    parsed = decode_posts(messages, keep=["partition", "offset", "value"])
    return parsed.select("partition", "offset", "value", validation_status(parsed).alias("status"))


def validation_counts(classified: DataFrame) -> DataFrame:
    """(status, n, first_partition, first_offset): messages per class and the
    smallest (partition, offset) among them."""
    return classified.groupBy("status").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.struct("partition", "offset")).alias("first"),
    ).select(
        "status",
        "n",
        F.col("first.partition").alias("first_partition"),
        F.col("first.offset").alias("first_offset"),
    )


def quarantine(classified: DataFrame, path: str) -> None:
    """Append the messages that cannot become posts, with their position and raw
    value, to a Parquet folder partitioned by status."""
    bad = classified.where(F.col("status") != "ok")
    bad.select("partition", "offset", "value", "status").write.mode("append").partitionBy(
        "status"
    ).parquet(path)


def unnest_search_pages(pages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """(page_id, keep..., id, created_at, text): one row per post of every successful,
    non-empty page; failed, empty and unparseable pages give no rows."""
    keep = ["page_id", *(keep or [])]
    read = pages.where(F.col("status") == 200).select(*keep, read_json("body", SEARCH_BODY).alias("b"))
    body = json_object(F.col("b"))
    ok = read.where(parse_count(body["meta"]["result_count"]) > 0)
    return ok.select(*keep, F.inline(page_posts(body)))


def encode_mention(m: DataFrame) -> Column:
    """The enriched-topic message of a mention row: created_at with milliseconds
    and 'Z', tweet_id as a bare number, counts written as digit strings in word
    order, contexts in match order, team."""
    wc = F.transform(
        F.col("words_count"),
        lambda x: F.struct(x["word"].alias("word"), x["count"].cast("string").alias("count")),
    )
    return F.to_json(
        F.struct(
            iso_millis("created_at").alias("created_at"),
            F.col("tweet_id").cast("decimal(19,0)").alias("tweet_id"),
            wc.alias("words_count"),
            F.col("contexts").alias("contexts"),
            F.col("team").alias("team"),
        ),
        _JSON_OUT,
    )


def decode_mentions(messages: DataFrame, value: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Enriched-topic messages to typed mention rows, one per message.

    Columns: keep..., created_at, tweet_id decimal(19,0), words_count
    array<struct<word, count int>> in stored order, contexts, team, created_date.
    """
    keep = keep or []
    staged = messages.select(*keep, read_json(as_text(value), WIRE_MENTION).alias("__m"))
    m = json_object(F.col("__m"))
    words = F.transform(
        _elements(m["words_count"]),
        lambda x: F.struct(
            F.try_variant_get(x, "$.word", "string").alias("word"),
            parse_count(F.try_variant_get(x, "$.count", "string")).alias("count"),
        ),
    )
    out = staged.select(
        *keep,
        parse_iso_utc(m["created_at"]).alias("created_at"),
        parse_id(m["tweet_id"]).alias("tweet_id"),
        words.alias("words_count"),
        F.try_variant_get(m["contexts"], "$", "array<string>").alias("contexts"),
        m["team"].alias("team"),
    )
    return out.withColumn("created_date", utc_date("created_at"))
