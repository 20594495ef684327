"""Interleaving sources at target weights by proportionate-fair scheduling.

The text of each source is cut into blocks of equal size. Block k
of a source with weight w may not start before slot floor(k / w), its release,
and must be placed by slot ceil((k + 1) / w), its deadline. Serving the
released block of the earliest deadline in each slot meets every deadline, so
after any number of slots each source is less than one block away from its
share.

A schedule that repeats needs whole numbers of slots for each source, which
weights seldom give. So slots are rounded up and blocks made smaller to match:
in every period a source brings exactly the text that its weight asks for, and
no error adds up however long the mixture is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spamsift.llm.tables import replace_columns
from spamsift.sources.tables import read

# Most text of one block, in characters.
BLOCK_CHARS = 65_536
# Full blocks of text in a period.
PERIOD = 1_000
# Documents that one task orders at a time.
BUCKET_ROWS = 20_000
# Weight of a source against its size when no weights are given: its text to
# this power, which lifts small sources and damps large ones.
DAMPING = 0.7


def period_shares(weights: DataFrame, period: int, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """(source, slots, chars): whole slots of a period for each source, and the
    text of each of its blocks, at most `block_chars`. Their product is the
    source's exact share. A period takes a few slots more than `period`, one for
    each source at most, and there must be few sources against the documents."""
    exact = F.col("weight") / F.sum("weight").over(Window.partitionBy()) * period
    return (weights.where("weight > 0").select("source", exact.alias("exact"), F.ceil(exact).cast("bigint").alias("slots"))
            .select("source", "slots", (F.col("exact") / F.col("slots") * block_chars).alias("chars")))


def period_schedule(shares: DataFrame) -> DataFrame:
    """(source, slots, chars, period, turns): the slots of one period that each
    source gets, in order, by earliest deadline among the released blocks."""
    row = shares.agg(F.array_sort(F.collect_list(F.struct("source", "slots", "chars"))).alias("sources"), F.sum("slots").cast("int").alias("period"))

    def serve(state: Column, slot: Column) -> Column:
        def deadline(served: Column, i: Column) -> Column:
            slots = F.get("sources", i)["slots"]
            released = F.floor(served * F.col("period") / slots) <= slot
            return F.when(released & (served < slots), F.struct(
                F.ceil((served + 1) * F.col("period") / slots).alias("deadline"), i.alias("source")))

        turn = F.array_min(F.transform(state["served"], deadline))["source"]
        return F.struct(
            F.transform(state["served"], lambda served, i: served + F.when(i == turn, 1).otherwise(0)).alias("served"),
            F.concat(state["order"], F.array(turn)).alias("order"))

    start = F.struct(F.transform("sources", lambda _: F.lit(0)).alias("served"), F.array().cast("array<int>").alias("order"))
    order = row.select("sources", "period", F.aggregate(F.sequence(F.lit(0), F.col("period") - 1), start, serve)["order"].alias("order"))
    return (order.select("period", F.posexplode("order").alias("slot", "turn"), "sources")
            .select("period", "slot", F.inline(F.array(F.get("sources", F.col("turn")))))
            .groupBy("source", "slots", "chars", "period").agg(F.array_sort(F.collect_list("slot")).alias("turns")))


def block_of(start: Column, plan: Column) -> Column:
    """The block of a source that holds a place in the source's text."""
    return F.floor(start / plan["chars"])


def slot_of(block: Column, plan: Column) -> Column:
    """The slot of a source's block, from the source's turns in a period."""
    return F.floor(block / plan["slots"]) * plan["period"] + F.get(plan["turns"], (block % plan["slots"]).cast("int"))


def interleave(docs: DataFrame, weights: DataFrame | None = None, source: str = "source", doc_id: str = "doc_id",
               text: str = "text", block_chars: int = BLOCK_CHARS, period: int = PERIOD) -> DataFrame:
    """Gives every document its place in the mixture.

    `weights` has one row (source, weight) for each source; without it, larger
    sources are damped by DAMPING. Adds block (the number of the document's
    block within its source), slot (the block's turn in the mixture; order by
    slot, then in_block) and in_block (characters of the block before the
    document), and balanced: whether all sources still have text at that slot,
    so that the weights hold up to there.

    No document is dropped: once a source ends, the others go on in the same
    proportion. Sources without a positive weight come after all others, with
    a null slot and block. A null source is a source of its own. Null and empty texts
    have no length and go with their neighbours. A text longer than a block stays
    whole, in the slot where it starts, and its source passes over the slots of
    the other blocks that it fills. Equal rows get places next to
    each other; input columns with the names of the new ones are replaced.
    """
    buckets = docs.count() // BUCKET_ROWS + 1
    keyed = docs.select("*", F.coalesce(F.length(text), F.lit(0)).cast("bigint").alias("__chars"),
                        F.xxhash64(doc_id, text).alias("__order")).withColumn("__bucket", F.pmod("__order", F.lit(buckets)))
    sizes = keyed.groupBy(F.col(source).alias("source"), F.col("__bucket").alias("bucket")).agg(F.sum("__chars").alias("chars"))
    totals = sizes.groupBy("source").agg(F.sum("chars").alias("total"))
    if weights is None:
        weights = totals.select("source", F.pow(F.greatest("total", F.lit(1)).cast("double"), F.lit(DAMPING)).alias("weight"))
    turns = period_schedule(period_shares(weights.select("source", "weight"), period, block_chars)).select(
        F.col("source").alias("scheduled"), F.struct("slots", "chars", "period", "turns").alias("plan"))
    ends = (totals.join(turns, F.col("source").eqNullSafe(F.col("scheduled")), "left")
            .select(F.col("source").alias("ended"), "plan",
                    F.min(slot_of(block_of(F.col("total"), F.col("plan")), F.col("plan"))).over(Window.partitionBy()).alias("first_end")))
    earlier = F.sum("chars").over(Window.partitionBy("source").orderBy("bucket")) - F.col("chars")
    places = (sizes.withColumn("earlier", earlier).join(ends, F.col("source").eqNullSafe(F.col("ended")))
              .select(F.struct("source", "bucket", "earlier", "plan", "first_end").alias("__place")))

    within = F.sum("__chars").over(Window.partitionBy(source, "__bucket").orderBy("__order", doc_id)
                                   .rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("__chars")
    place = F.col("__place")
    placed = keyed.withColumn("__within", within).join(
        places, keyed[source].eqNullSafe(place["source"]) & (F.col("__bucket") == place["bucket"]))
    start = place["earlier"] + F.col("__within")
    block = block_of(start, place["plan"])
    slot = slot_of(block, place["plan"])
    return replace_columns(placed, block=block, slot=slot, in_block=start - F.coalesce(F.ceil(block * place["plan"]["chars"]), F.lit(0)),
                           balanced=F.coalesce(slot < place["first_end"], F.lit(False))
                           ).drop("__chars", "__order", "__bucket", "__within", "__place")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in a mixture of all sources."""
    return interleave(read(spark, folder, "documents").select("doc_id", "source", "text")).drop("text")
