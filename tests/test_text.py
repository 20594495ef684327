from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import functions as F

from spamsift.functions import text
from spamsift.operators import features


def _tokens(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")
    rows = df.select("i", text.tokens(F.col("t")).alias("tok"),
                     text.filtered_tokens(F.col("t")).alias("flt")).orderBy("i").collect()
    return [(r.tok, r.flt) for r in rows]


def test_tokens_and_stop_words(spark):
    got = _tokens(spark, ["Don't MISS this: win $1,000 now!!", "a_b e-mail café Größe",
                          "We'll see", "the and of", "!!!", "", None])
    assert got[0] == (["don", "t", "miss", "this", "win", "1", "000", "now"], ["miss", "win", "1", "000"])
    assert got[1] == (["a_b", "e", "mail", "caf", "gr", "e"], ["a_b", "e", "mail", "caf", "gr", "e"])
    assert got[2] == (["we", "ll", "see"], ["ll", "see"])
    assert got[3] == (["the", "and", "of"], [])
    assert got[4] == ([], []) and got[5] == ([], [])
    assert got[6] == (None, None)


def test_stop_list_is_sparks_default(spark):
    assert list(text.ENGLISH_STOP_WORDS) == StopWordsRemover.loadDefaultStopWords("english")
    assert len(text.ENGLISH_STOP_WORDS) == 181


def test_full_width_and_unicode_lowering(spark):
    # full-width letters separate tokens; the Kelvin sign lower-cases to ASCII k
    got = _tokens(spark, ["ＡＢＣ abc", "Kelvin"])
    assert got[0][0] == ["abc"]
    assert got[1][0] == ["kelvin"]


def test_embedding_divides_by_all_tokens(spark):
    vocab = spark.createDataFrame([("a", [1.0, 2.0])], "word string, vector array<float>")
    docs = spark.createDataFrame([(0, ["a"]), (1, ["a", "zz"]), (2, ["zz"]), (3, [])],
                                 "msg_id int, filtered_words array<string>")
    rows = {r.msg_id: r for r in features.embed(docs, vocab, ["msg_id"], width=2).collect()}
    assert rows[0].vector == [1.0, 2.0] and rows[0].n_known == 1
    assert rows[1].vector == [0.5, 1.0] and rows[1].n_unknown == 1
    assert rows[2].vector == [0.0, 0.0] and rows[3].vector == [0.0, 0.0]
    assert rows[3].n_known == 0 and rows[3].n_unknown == 0


def test_index_labels_keeps_ham(spark):
    df = spark.createDataFrame([("spam",), ("spam",), ("Spam",), (None,)], "feature2 string")
    rows = {r.label: (r.label_index, r.n) for r in features.index_labels(df).collect()}
    assert rows == {"Spam": (0.0, 1), "ham": (1.0, 0), "spam": (2.0, 2)}
