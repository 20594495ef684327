"""Decoding and validating JSON envelope lines.

A line is one JSON object whose members are records; a record is an object
whose member values, in document order, are subject, text and label. Names
carry no meaning, so both levels are parsed into maps, which keep document
order and repeated keys. Only strict JSON counts. Parsing in two steps means one bad record never
nulls the rest of its envelope.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spamsift.sources.tables import LABELS

LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType(), False),
    T.StructField("stream", T.StringType(), False),
    T.StructField("received_at", T.TimestampType(), False),
    T.StructField("value", T.StringType(), True),
])

_MAP = "map<string,string>"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
WIDTH = 3


def with_members(lines: DataFrame, *keep: str) -> DataFrame:
    """`keep` columns, value, and the members of each envelope in document order, as
    `_members`: an array of (record_key, raw, is_object); null unless the whole of
    `value` is one JSON object.

    Spark's parser stops after the first JSON value. The text is therefore
    parsed as the first of two array elements; the second is named by the
    text's own digest, so text that closes the array early or adds elements
    never yields exactly these two.

    Each step has its columns computed before the next one uses them several times.
    As one expression, Spark would parse a text anew at each use.
    """
    value, digest = F.col("value"), F.md5("value")
    pair = F.from_json(F.concat(F.lit("["), value, F.lit(',{"'), digest, F.lit('":""}]')), f"array<{_MAP}>", _STRICT)
    # Spark returns a string member without its quotes, so a string that holds
    # JSON text looks like an object. With a space put before each brace that
    # opens a string, only real objects still start with one.
    spaced = F.regexp_replace(value, r'"(\{|\\u007[bB])', '" {')
    parsed = lines.select(*keep, value, pair.alias("_pair"), spaced.alias("_spaced"))
    whole = (F.size("_pair") == 2) & F.map_contains_key(F.get("_pair", 1), digest)
    found = F.map_entries(F.get("_pair", 0))
    real = F.when(F.col("_spaced") == value, found).otherwise(F.map_entries(F.from_json("_spaced", _MAP, _STRICT)))
    parsed = parsed.select(*keep, value, F.when(whole, found).alias("_found"), F.when(whole, real).alias("_real"))
    return parsed.select(*keep, value, F.zip_with("_found", "_real", lambda m, r: F.struct(
        m["key"].alias("record_key"), m["value"].alias("raw"),
        F.coalesce(r["value"].startswith("{"), F.lit(False)).alias("is_object"))).alias("_members"))


def record_fields(member: Column) -> Column:
    """Field values of an envelope member in document order; null unless it is an object."""
    return F.when(member["is_object"], F.map_values(F.from_json(member["raw"], _MAP, _STRICT)))


def dedupe_lines(lines: DataFrame) -> DataFrame:
    """One row per line_id with the first delivery's stream and value, first
    and last arrival and the delivery count. Copies of a hot line collapse in
    the map-side partial aggregate."""
    first = F.min_by(F.struct("stream", "value"), F.struct("received_at", "value", "stream"))
    return (lines.groupBy("line_id").agg(
        first.alias("_first"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.count(F.lit(1)).alias("deliveries"))
        .select("line_id", "_first.stream", "_first.value", "first_received_at",
                "last_received_at", "deliveries"))


def merge_deliveries(existing: DataFrame, update: DataFrame) -> DataFrame:
    """Fold newly seen deliveries (already in dedupe_lines form) into an
    existing deduplicated table: earliest first arrival wins, counts add."""
    both = existing.unionByName(update)
    first = F.min_by(F.struct("stream", "value"), F.struct("first_received_at", "value", "stream"))
    return (both.groupBy("line_id").agg(
        first.alias("_first"),
        F.min("first_received_at").alias("first_received_at"),
        F.max("last_received_at").alias("last_received_at"),
        F.sum("deliveries").cast("bigint").alias("deliveries"))
        .select("line_id", "_first.stream", "_first.value", "first_received_at",
                "last_received_at", "deliveries"))


def decode(lines: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One row per member of each object envelope, in document order:
    `keep` columns, pos, record_key, n_fields and fields."""
    members = with_members(lines, *keep).select(*keep, F.posexplode("_members").alias("pos", "_member"))
    fields = record_fields(F.col("_member"))
    return members.select(*keep, F.col("pos").cast("int").alias("pos"), "_member.record_key",
                          F.size(fields).cast("int").alias("n_fields"),
                          fields.alias("fields")).withColumn(
        "n_fields", F.when(F.col("fields").isNull(), F.lit(None).cast("int"))
        .otherwise(F.col("n_fields")))


def positional(decoded: DataFrame, width: int = WIDTH,
               keep: tuple[str, ...] = ("line_id", "pos")) -> DataFrame:
    """Name the fields of object records by position: feature0..feature{width-1},
    null past the end, with `short` and `wide` flags."""
    objects = decoded.where(F.col("fields").isNotNull())
    named = [F.get(F.col("fields"), i).alias(f"feature{i}") for i in range(width)]
    return objects.select(*keep, *named,
                          (F.col("n_fields") < width).alias("short"),
                          (F.col("n_fields") > width).alias("wide"))


def record_reason(fields: Column) -> Column:
    """First rule a record breaks, or null when it is accepted."""
    return (F.when(fields.isNull(), F.lit("bad_record"))
            .when(F.size(fields) != WIDTH, F.lit("wrong_width"))
            .when(F.get(fields, 1).isNull(), F.lit("null_text"))
            .when(F.get(fields, 2).isNull() | ~F.get(fields, 2).isin(*LABELS), F.lit("bad_label")))


def unreadable_reason(fields: Column) -> Column:
    """Why a record has no text to classify, or null when it has one. Its label
    and further fields play no part."""
    return (F.when(fields.isNull(), F.lit("bad_record"))
            .when(F.size(fields) < 2, F.lit("wrong_width"))
            .when(F.get(fields, 1).isNull(), F.lit("null_text")))


def validate(lines: DataFrame, keep: tuple[str, ...] = ("line_id", "stream"),
             rule: Callable[[Column], Column] = record_reason) -> DataFrame:
    """Every envelope line and record with a verdict.

    Rows: one per rejected line (pos null, reason `bad_envelope`) and one per
    record of an object envelope, with the reason that `rule` gives (null when accepted) and
    its first three fields. `value` keeps the raw text of a rejected line or
    record, so that it can be repaired. `{}` yields no rows. Downstream filters split the
    result into accepted records and the quarantine.
    """
    # A line that is no envelope goes on as one member without a key, so that each
    # text is parsed once. As an outer explode, since Spark would otherwise parse
    # every text beforehand to see whether it has members.
    bad_line = F.array(F.struct(F.lit(None).cast("string").alias("record_key"), F.col("value").alias("raw"),
                                F.lit(None).cast("boolean").alias("is_object")))
    members = with_members(lines, *keep).select(*keep, F.posexplode_outer(F.coalesce("_members", bad_line)).alias("pos", "_member"))
    is_line = F.col("_member.is_object").isNull()
    records = members.where("pos is not null").select(
        *keep, F.when(~is_line, F.col("pos")).cast("int").alias("pos"), record_fields(F.col("_member")).alias("_f"),
        "_member.raw", is_line.alias("_line"))
    records = records.withColumn("reason", F.when(F.col("_line"), F.lit("bad_envelope")).otherwise(rule(F.col("_f"))))
    return records.select(
        *keep, "pos", "reason", *[F.get(F.col("_f"), i).alias(f"feature{i}") for i in range(WIDTH)],
        F.when(F.col("reason").isNotNull(), F.col("raw")).alias("value"))


def accepted(verdicts: DataFrame) -> DataFrame:
    return verdicts.where(F.col("reason").isNull()).drop("reason", "value")


def rejected(verdicts: DataFrame) -> DataFrame:
    return verdicts.where(F.col("reason").isNotNull()).select(
        "line_id", "stream", "pos", "reason", "value")
