"""Fingerprints of texts by consistent weighted sampling.

A text is a set of words, each weighted by how often it occurs.  Every sample of
a fingerprint picks one word of the text with a chance in proportion to its
weight, and it picks consistently: two texts pick alike with a probability equal
to the generalised Jaccard similarity of their weights, the sum of the smaller
weights over that of the larger ones.  So the share of equal samples estimates
how alike two texts are, however long they are.

The samples are gamma-based.  For a word of weight S, sample i draws r and c from
Gamma(2, 1) and b from [0, 1), all of them hashes of word and i.  With
t = floor(ln S / r + b), its value is c exp(-r (t - b + 1)), and the word of the least
value is picked.  That value tells word and t apart, so a fingerprint keeps only
a hash of it.

Only built-in Spark functions run.  Words are those of :mod:`crecer.llm.words`; a
text without any counts as one word of its own, a null text as an empty one.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLES = 64
COLUMNS = 8  # samples that one row computes; more make methods that Java no longer compiles
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: The least value of a text is above REACH / (number of its words) with a probability of
#: exp(-REACH), so larger ones needn't be worked out.
REACH = 16.0


def _bind(value: Column, use) -> Column:
    """``use(value)`` with the value worked out once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def word_weights(text: Column) -> Column:
    """The distinct words of a text, as hashes:
    ``array<struct<word: bigint, weight: double, share: double>>``."""
    text = F.coalesce(text, F.lit(""))
    found = F.array_remove(F.split(F.lower(text), BETWEEN_WORDS), "")
    hashes = F.transform(found, lambda word: F.xxhash64(word))

    def counted(words: Column) -> Column:
        last = F.filter(F.sequence(F.lit(1), F.size(words)), lambda i: ~F.get(words, i).eqNullSafe(F.get(words, i - 1)))

        def weigh(ends: Column) -> Column:
            weight = lambda end, i: (end - F.when(i > 0, F.get(ends, i - 1)).otherwise(0)).cast("double")
            return F.transform(ends, lambda end, i: _word(F.get(words, end - 1), weight(end, i), weight(end, i) / F.size(words)))

        return _bind(last, weigh)

    none = F.array(_word(F.xxhash64(text, F.lit(0)), F.lit(1.0), F.lit(1.0)))
    return _bind(F.sort_array(hashes), lambda words: F.when(F.size(words) > 0, counted(words)).otherwise(none))


def _word(word: Column, weight: Column, share: Column) -> Column:
    return F.struct(word.alias("word"), weight.alias("weight"), share.alias("share"))


def _uniform(bits: Column, at: int, size: int) -> Column:
    """A number within (0, 1) from ``size`` bits of a hash."""
    part = F.shiftrightunsigned(bits, at).bitwiseAND(F.lit((1 << size) - 1))
    return (part + 0.5) * 2.0**-size


def _value(bits: Column) -> Column:
    """The value of a word in one sample, or null if it is too large to be the least."""
    more = F.xxhash64(bits)
    r = _uniform(bits, 0, 21) * _uniform(bits, 21, 21)  # exp(-r)
    c = _uniform(more, 0, 32) * _uniform(more, 32, 32)  # exp(-c)
    b = _uniform(bits, 42, 21)
    step = F.floor(F.col("log_weight") / -F.ln(r) + b) - b + 1
    # c >= 1 - exp(-c), and exp(-r step) >= exp(-r) / weight
    return F.when((1 - c) * r <= F.col("reach"), -F.ln(c) * F.exp(F.ln(r) * step))


def signatures(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """``keys`` and ``signature`` (``array<int>``) of each text.

    The keys tell rows apart; rows that agree in all of them are taken for copies
    and come back once.  A frame that is already partitioned by one of the keys is
    not shuffled again.
    """
    # Every text has words, so none is lost; a plain explode would count them all first, to filter.
    words = texts.select(*keys, F.explode_outer(word_weights(F.col(text))).alias("w"))
    reach = (F.col("w.share") * REACH).alias("reach")
    words = words.select(*keys, F.col("w.word").alias("word"), F.ln("w.weight").alias("log_weight"), reach)
    blocks = F.explode(F.array(*(F.lit(i) for i in range(SAMPLES // COLUMNS)))).alias("block")
    drawn = words.select(*keys, "word", "log_weight", "reach", blocks)
    bits = [F.xxhash64("word", "block", F.lit(i)).alias(f"bits{i}") for i in range(COLUMNS)]
    drawn = drawn.select(*keys, "block", "log_weight", "reach", *bits)
    least = drawn.groupBy(*keys, "block").agg(*(F.min(_value(F.col(f"bits{i}"))).alias(f"least{i}") for i in range(COLUMNS)))
    part = F.struct("block", F.array(*(F.hash(f"least{i}") for i in range(COLUMNS))).alias("samples"))
    parts = least.groupBy(*keys).agg(F.array_sort(F.collect_list(part)).alias("parts"))
    return parts.select(*keys, F.flatten(F.col("parts.samples")).alias("signature"))


def as_text(signature: Column) -> Column:
    """A signature as hexadecimal text, eight digits a sample."""
    return F.array_join(F.transform(signature, lambda s: F.lpad(F.hex(s.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")), "")


def likeness(one: Column, other: Column) -> Column:
    """The share of equal samples: an estimate of the generalised Jaccard similarity."""
    return reduce(add, (F.when(F.get(one, F.lit(i)) == F.get(other, F.lit(i)), 1).otherwise(0) for i in range(SAMPLES))) / float(SAMPLES)
