"""Document fingerprints from the words that tell texts apart (I-Match with randomised lexicons).

Words found in very many documents say little about one of them, and very rare ones are often slips.
The words between, by inverse document frequency, form the lexicon. A fingerprint hashes a text's
distinct lexicon words in sorted order: all of them, and those in each of 32 random subsets of the
lexicon. An edit changes only the hashes of subsets that hold a changed word. The subsets have four
sizes, so some fit a note and some a book.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from confsearch.llm.tables import written

#: Shares of the documents that a lexicon word is found in: inverse document frequencies of 1.4 to 5.3.
LEAST_SHARE, MOST_SHARE = 0.005, 0.25
#: 8 subsets of each size; a size is the share 4^-1 to 4^-4 of the lexicon.
SIZES, PER_SIZE = 4, 8
WHOLE, PART = 16, 4  # hex digits of the hash of all words, and of each subset's


def distinct_words(text: Column) -> Column:
    """Lower-case runs of letters and digits, each once."""
    return F.array_distinct(F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != ""))


def _subsets(word: Column) -> Column:
    """A bit for each subset that the word belongs to, by hashes alone."""
    masks, kept = [], None
    for size in range(SIZES):
        draws = F.xxhash64(word, F.lit(2 * size)).bitwiseAND(F.xxhash64(word, F.lit(2 * size + 1)))
        kept = draws if kept is None else kept.bitwiseAND(draws)
        masks.append(F.shiftleft(kept.bitwiseAND((1 << PER_SIZE) - 1), size * PER_SIZE))
    return reduce(Column.bitwiseOR, masks)


def lexicon(docs: DataFrame, least: float = LEAST_SHARE, most: float = MOST_SHARE) -> DataFrame:
    """``word`` and ``code`` of all words found in ``least`` to ``most`` of the texts.

    There are at most as many as a text has distinct words on average, divided by ``least``,
    however many texts there are. A code is a hash of 32 bits, then the word's bits of subsets. A null
    text counts as empty."""
    texts = docs.agg(F.count("*")).first()[0]
    counts = docs.select(F.explode_outer(distinct_words(F.col("text"))).alias("word")).groupBy("word").count()
    kept = counts.where("word is not null").where(F.col("count").between(least * texts, most * texts))
    return written(kept.select("word", F.shiftleft(F.xxhash64("word"), 32).bitwiseOR(_subsets(F.col("word"))).alias("code")), "lexicon")


def fingerprints(docs: DataFrame, words: DataFrame) -> DataFrame:
    """``doc_id`` (of any type) and ``fingerprint`` of ``docs`` (doc_id, text), with a :func:`lexicon`.

    A fingerprint has 16 hex digits for all lexicon words of the text, which copies share, and after a
    blank 4 for each subset, 0000 where the text has none of its words. A text without any lexicon word
    is known by its own hash alone. Rows with equal doc_id and text give one row."""
    # hashed before the words are spread over rows, or every row would hash the text again
    hashed = docs.select("doc_id", F.md5(F.coalesce("text", F.lit(""))).alias("digest"), distinct_words(F.col("text")).alias("words"))
    spread = hashed.select("doc_id", "digest", F.posexplode_outer("words").alias("place", "word")).join(words, "word", "left")
    own = spread.where("code is not null or coalesce(place, 0) = 0").groupBy("doc_id", "digest").agg(F.sort_array(F.collect_set("code")).alias("codes"))
    hexed = lambda number, digits: F.lpad(F.lower(F.hex(number)), digits, "0")
    within = F.transform(F.sequence(F.lit(0), F.lit(SIZES * PER_SIZE - 1)), lambda bit: F.filter("codes", lambda code: F.getbit(code, bit) == 1))
    # zero is left for subsets without a word
    parts = F.transform(within, lambda some: F.when(F.size(some) > 0, hexed(F.pmod(F.xxhash64(some), F.lit(16 ** PART - 1)) + 1, PART))
                        .otherwise("0" * PART))
    whole = F.when(F.size("codes") > 0, hexed(F.xxhash64("codes"), WHOLE)).otherwise(F.substring("digest", 1, WHOLE))
    return own.select("doc_id", F.concat_ws(" ", whole, parts).alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1 (equal).

    The share of equal hashes among the subsets that either text has words of. A subset counts by the
    inverse of its size: the fewer words it has, the closer its share is to that of common words."""
    weights = F.array(*(F.lit(4.0 ** size) for size in range(SIZES) for _ in range(PER_SIZE)))
    agree = F.zip_with(F.split(a, " "), F.split(b, " "), lambda x, y: F.when(x != y, -1.0).when(x == "0" * PART, 0.0).otherwise(1.0))
    weighed = F.zip_with(F.slice(agree, 2, SIZES * PER_SIZE), weights, lambda sign, weight: sign * weight)
    sums = F.aggregate(weighed, F.struct(F.lit(0.0).alias("equal"), F.lit(0.0).alias("all")),
                       lambda s, w: F.struct((s["equal"] + F.greatest(w, F.lit(0.0))).alias("equal"), (s["all"] + F.abs(w)).alias("all")),
                       lambda s: F.try_divide(s["equal"], s["all"]))
    return F.when(a == b, 1.0).otherwise(F.coalesce(sums, F.lit(0.0)))
