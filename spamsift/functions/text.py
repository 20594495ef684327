"""Column expressions for the text stages: tokens and stop-word filtering.

All are built-in Spark SQL expressions, so they run inside whole-stage
codegen on batch tables and streams alike.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of ASCII letters, digits or underscore, taken
# after full Unicode lower-casing; every other character separates tokens.
TOKEN_PATTERN = "[a-z0-9_]+"

# Spark ML's default English stop list (StopWordsRemover, "english"),
# 181 words in its own order. Entries with an apostrophe never match a token.
ENGLISH_STOP_WORDS = (
    "i me my myself we our ours ourselves you your yours yourself yourselves "
    "he him his himself she her hers herself it its itself they them their "
    "theirs themselves what which who whom this that these those am is are "
    "was were be been being have has had having do does did doing a an the "
    "and but if or because as until while of at by for with about against "
    "between into through during before after above below to from up down in "
    "out on off over under again further then once here there when where why "
    "how all any both each few more most other some such no nor not only own "
    "same so than too very s t can will just don should now i'll you'll "
    "he'll she'll we'll they'll i'd you'd he'd she'd we'd they'd i'm you're "
    "he's she's it's we're they're i've we've you've they've isn't aren't "
    "wasn't weren't haven't hasn't hadn't don't doesn't didn't won't "
    "wouldn't shan't shouldn't mustn't can't couldn't cannot could here's "
    "how's let's ought that's there's what's when's where's who's why's would"
).split()


# Tokens in SQL: full Unicode lower-casing maps U+0130 to "i" plus U+0307,
# which SQL engines with simple case mapping need spelled out.
TOKENS_SQL_EXPR = "regexp_extract_all(lower(replace({0}, chr(304), 'i' || chr(775))), '[a-z0-9_]+')"

# The stop list as a SQL list literal, for the reference SQL of the text jobs.
STOP_WORDS_SQL = "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH_STOP_WORDS) + "]"


def tokens(text: Column) -> Column:
    """Lower-case word tokens of `text`, in order, repeats kept; null stays null."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def without_stop_words(words: Column) -> Column:
    """`words` minus English stop words, keeping order and repeats.

    `IN` over the literal list is turned into a hash-set lookup by the
    optimizer, so the cost per token does not grow with the list.
    """
    return F.filter(words, lambda w: ~w.isin(*ENGLISH_STOP_WORDS))


def filtered_tokens(text: Column) -> Column:
    return without_stop_words(tokens(text))
