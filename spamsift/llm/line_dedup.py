"""Removal of passages that repeat across documents, by windows of three lines.

A copied passage may stand inside a long paragraph or have lines of one word
each, so line breaks alone don't make good lines. A line here lies between two
cuts, and a cut stands before each word whose hash is the least of the seven
around it, where the starts of long lines and sentences come before all other
words. Only neighbours decide on a cut, so equal passages have equal lines
whatever stands around them, of four words at least and seven in the mean.

Three consecutive lines are hashed as one window. Windows that occur more than
once anywhere are found with one aggregate; the first occurrence (by document id,
then place) stays, and the words that later ones cover are merged and removed.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spamsift.llm.tables import replace_columns, stored
from spamsift.sources.tables import read

WINDOW_LINES = 3
# Words on each side of a cut whose hashes are larger.
CUT_REACH = 3
LARGEST = 2 ** 63 - 1
# The least of seven hashes is hardly ever larger than this, so most words need
# no comparison.
CUT_BELOW = LARGEST // 3
SPACES = " \n"
ENDS = (". ", "? ", "! ", "\n")
# Ends of words are marked with this sign, which splits faster than a pattern;
# texts that hold the sign themselves are split by the pattern.
MARK = "\x1e"


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with `value` computed once and not for each element of an
    array that `use` goes through."""
    return F.get(F.transform(F.array(value), use), 0)


def bare_words(text: Column) -> Column:
    """The words of a text without the space or line break after each;
    those that start a line or a sentence begin with a mark."""
    marked = reduce(lambda out, end: F.replace(out, F.lit(end), F.lit(end + MARK)), ENDS, F.concat(F.lit(MARK), text))
    return F.split(reduce(lambda out, space: F.replace(out, F.lit(space), F.lit(" ")), SPACES[1:], marked), " ")


def whole_words(text: Column) -> Column:
    """The same words with what separates them; joined they give the text."""
    marked = reduce(lambda out, space: F.replace(out, F.lit(space), F.lit(space + MARK)), SPACES, text)
    return F.when(F.contains(text, F.lit(MARK)), F.split(text, f"(?<=[{SPACES}])")).otherwise(F.split(marked, MARK))


def word_hashes(words: Column) -> Column:
    """A hash for each word, negative for the starts of lines and sentences of
    more than CUT_REACH words, or after such."""
    def starts(i: Column) -> Column:
        return F.coalesce(F.startswith(F.get(words, i), F.lit(MARK)), F.lit(False))

    def hashed(word: Column, i: Column) -> Column:
        long = reduce(or_, (~reduce(or_, (starts(i + side * k) for k in range(1, CUT_REACH + 1))) for side in (1, -1)))
        own = F.shiftrightunsigned(F.xxhash64(word), 1)
        return F.when(F.startswith(word, F.lit(MARK)) & long, -own - 1).otherwise(own)
    return F.transform(words, hashed)


def cuts(hashes: Column) -> Column:
    """The places of the words before which a line starts, and the text's end."""
    edge = F.array_repeat(F.lit(LARGEST), CUT_REACH)

    def cut(around: Column) -> Column:
        # Of equal hashes the first counts, so a repeated word makes no cuts.
        def least(own: Column, i: Column) -> Column:
            sides = [c for k in range(1, CUT_REACH + 1) for c in (own < F.get(around, i - k), own <= F.get(around, i + k))]
            return reduce(lambda further, near: near & further, reversed(sides))
        return F.transform(around, lambda own, i: F.when((own < CUT_BELOW) & least(own, i), i - CUT_REACH).otherwise(-1))
    inner = F.array_remove(once(F.concat(edge, hashes, edge), cut), -1)
    return F.array_distinct(F.concat(F.array(F.lit(0)), inner, F.array(F.size(hashes))))


def windows(docs: DataFrame, size: int) -> DataFrame:
    """(id, version, window, place, words, again): each run of `size` lines by
    its first word and number of words, and whether it repeats an earlier one of
    its own document."""
    def lines(words: Column, cuts: Column) -> Column:
        def line(start: Column, k: Column) -> Column:
            return F.struct(start.alias("place"), F.xxhash64(F.slice(words, start + 1, F.get(cuts, k + 1) - start)).alias("hash"))
        return F.concat(F.transform(F.slice(cuts, F.lit(1), F.size(cuts) - 1), line),
                        F.array(F.struct(F.size(words).alias("place"), F.lit(0).cast("bigint").alias("hash"))))

    def found(lines: Column) -> Column:
        def window(first: Column, k: Column) -> Column:
            return F.struct(F.xxhash64(first["hash"], *(F.get(lines, k + n)["hash"] for n in range(1, size))).alias("window"),
                            first["place"].alias("place"), (F.get(lines, k + size)["place"] - first["place"]).alias("words"))
        return F.transform(F.slice(lines, F.lit(1), F.greatest(F.size(lines) - size, F.lit(0))), window)

    def compared(found: Column) -> Column:
        # Few documents repeat a window of their own, and only those are sorted.
        repeats = F.size(F.array_distinct(F.transform(found, lambda own: own["window"]))) < F.size(found)
        return once(F.when(repeats, F.array_sort(found)).otherwise(found), marked)

    def marked(found: Column) -> Column:
        return F.transform(found, lambda own, i: F.struct(own["window"].alias("window"), own["place"].alias("place"), own["words"].alias("words"),
                                                          F.coalesce(F.get(found, i - 1)["window"] == own["window"], F.lit(False)).alias("again")))

    cut = once(once(bare_words(F.col("text")), word_hashes), lambda words: once(cuts(words), lambda places: lines(words, places)))
    return docs.select("id", "version", F.inline(once(once(cut, found), compared)))


def later_occurrences(found: DataFrame) -> DataFrame:
    """(id, version, place, words) of every occurrence of a window but its first."""
    repeated = found.groupBy("window").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id")).where("first_id < last_id")
    # The join's partitions serve nothing else, so Spark can split those of
    # common windows.
    places = ["id", "version", "place", "words"]
    return found.where("not again").join(repeated, "window").where("id > first_id").select(places).unionByName(found.where("again").select(places))


def merged(places: Column) -> Column:
    """Sorted (place, end) pairs as runs that neither touch nor overlap. Windows
    start and end in the same order, so neighbours are enough."""
    starts = F.filter(places, lambda p, i: (i == 0) | (p["place"] > F.get(places, i - 1)["end"]))
    ends = F.filter(places, lambda p, i: (i == F.size(places) - 1) | (p["end"] < F.get(places, i + 1)["place"]))
    return F.zip_with(starts, ends, lambda a, b: F.struct(a["place"].alias("place"), b["end"].alias("end")))


def remove_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = WINDOW_LINES) -> DataFrame:
    """Replaces `text` by what remains without repeated passages, and adds
    words_removed.

    Every passage stays where it first occurs, so no text is lost
    altogether; a document that only repeats others becomes empty. Texts of
    fewer lines than a window (a dozen words), null texts and documents without
    an id stay as they are, and an empty table stays empty. A text of any length
    is treated whole. Rows that share an id count as one document, so exact
    repeats of a row stay alike. An input column words_removed is replaced.
    """
    own = docs.select(F.col(doc_id).alias("id"), F.xxhash64(text).alias("version"), F.col(text).alias("text")).where("id is not null and text is not null")
    gone = (later_occurrences(stored(windows(own, size), "passages/windows")).groupBy("id", "version")
            .agg(F.array_sort(F.collect_set(F.struct("place", (F.col("place") + F.col("words")).alias("end")))).alias("places"))
            .select(F.col("id").alias("__id"), F.col("version").alias("__version"), once(F.col("places"), merged).alias("__gone")))
    joined = docs.join(gone, (docs[doc_id] == gone["__id"]) & (F.xxhash64(docs[text]) == gone["__version"]), "left")
    # What stays lies between the end of one run and the start of the next.
    def stays(words: Column) -> Column:
        return F.array_join(F.zip_with(F.concat(F.array(F.lit(0)), F.col("__gone.end")), F.concat(F.col("__gone.place"), F.array(F.size(words))),
                                       lambda start, end: F.array_join(F.slice(words, start + 1, end - start), "")), "")

    removed = F.aggregate("__gone", F.lit(0), lambda n, run: n + run["end"] - run["place"])
    names = {text: F.when(F.col("__gone").isNull(), docs[text]).otherwise(once(whole_words(docs[text]), stays)),
             "words_removed": F.coalesce(removed, F.lit(0)).cast("bigint")}
    return replace_columns(joined, **names).select(*docs.drop("words_removed").columns, "words_removed")


def deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that earlier documents hold."""
    return remove_repeated_lines(read(spark, folder, "documents").select("doc_id", "text"))
