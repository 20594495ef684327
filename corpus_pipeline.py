"""From raw documents to a training mixture, one stage after the other.

Each stage takes the documents that the one before kept and returns documents
again; the last returns them in the order of the mixture. `run` writes every
stage to shared storage and reads it back, so a lost executor costs one stage at
most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spamsift.llm.decontamination import mark_contamination
from spamsift.llm.line_dedup import remove_repeated_lines
from spamsift.llm.mixing import interleave
from spamsift.llm.near_duplicates import near_duplicate_classes
from spamsift.llm.tables import stored
from spamsift.llm.toxicity import learn_from_documents, score_toxicity
from spamsift.sources.tables import read


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the lexicon learned from `labels` doesn't call toxic."""
    return score_toxicity(docs, learn_from_documents(spark, folder)).where("predicted = 0").select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that earlier ones hold. Those of which
    nothing is left were copies throughout and go."""
    left = remove_repeated_lines(docs).where("words_removed = 0 or trim(text) <> ''")
    return left.withColumn("n_chars", F.when(F.col("words_removed") > 0, F.length("text")).otherwise(F.col("n_chars")).cast("bigint")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each class of near duplicates."""
    return near_duplicate_classes(docs).where("class_id is null or class_id = doc_id").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no text of the benchmark."""
    return mark_contamination(docs, read(spark, folder, "benchmark")).where("not contaminated").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents in training order, each with its place in the mixture."""
    return interleave(docs).orderBy(F.col("slot").asc_nulls_last(), "in_block", "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("repeated passages", drop_repeated_passages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixture", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents of a folder of tables."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), f"corpus/{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, folder)
