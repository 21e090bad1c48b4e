"""Short fingerprints of texts, whose likeness estimates how many word runs two texts share.

One-permutation MinHash: a text's five-word runs are hashed once, the top bits of a hash choose one
of 128 bins, and each bin keeps its smallest hash. Two texts with a share J of common runs agree in
a share J of their bins. A bin that no run fell into takes the value of the first filled bin in a
random order of its own (optimal densification), so short texts can be compared as well. Of each
bin only the lowest eight bits are kept, as two hexadecimal digits. Different values agree in them
once in 256 times, which ``likeness`` subtracts again.

All steps are column expressions on one row, so fingerprints need no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WIDTH = 5
BINS_LOG = 7
BINS = 1 << BINS_LOG
DIGITS = 2
"""Hexadecimal digits stored of each bin."""


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once for each row."""
    return F.get(F.transform(F.array(value), body), 0)


def _bin(run: Column) -> Column:
    return F.shiftrightunsigned(run, 64 - BINS_LOG)


def run_hashes(text: Column) -> Column:
    """Sorted hashes of every run of five words; a shorter text is one run, one without words null.

    Words are separated by white space; letter case does not matter.
    """
    def runs(words: Column) -> Column:
        starts = F.when(F.size(words) > 0, F.sequence(F.lit(0), F.greatest(F.size(words) - WIDTH, F.lit(0))))
        return F.transform(starts, lambda at: F.xxhash64(*(F.get(words, at + k) for k in range(WIDTH))))

    return F.sort_array(_let(F.array_remove(F.split(F.lower(text), r"\s+"), ""), runs))


def _packed(smallest: Column) -> Column:
    """The digits of all bins, from the smallest hash of each filled one."""
    def chosen(place: Column, bins: Column) -> Column:
        order = F.transform(bins, lambda b, k: F.xxhash64(place, b).bitwiseAND(-BINS).bitwiseOR(k.cast("long")))
        own = F.array_position(bins, place)
        return F.when(own > 0, own - 1).otherwise(F.array_min(order).bitwiseAND(BINS - 1)).cast("int")

    def digits(place: Column, bins: Column) -> Column:
        # Hashing the place along lets two different values agree in some bins, never in all they fill.
        value = F.xxhash64(F.get(smallest, chosen(place, bins)), place).bitwiseAND(16**DIGITS - 1)
        return F.substring(F.hex(value + 16**DIGITS), 2, DIGITS)

    places = F.sequence(F.lit(0).cast("long"), F.lit(BINS - 1).cast("long"))
    return _let(F.transform(smallest, _bin), lambda bins: F.array_join(F.transform(places, lambda p: digits(p, bins)), ""))


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text: 256 hexadecimal digits, or an empty string without any words.

    Equal texts have equal fingerprints. A null text counts as empty.
    """
    # Sorted hashes of one bin stand together, the smallest first.
    smallest = lambda runs: F.filter(runs, lambda run, k: (k == 0) | (_bin(run) != _bin(F.get(runs, k - 1))))
    return F.coalesce(_let(_let(run_hashes(text), smallest), lambda found: F.when(found.isNotNull(), _packed(found))), F.lit(""))


def likeness(one: Column, other: Column) -> Column:
    """The estimated share of word runs that two texts have in common, from 0 to 1.

    The standard error is at most 0.045. Two texts without words are alike, one of them and any
    other text are not. Null if a fingerprint is null.
    """
    def share(one: Column, other: Column) -> Column:
        pair = lambda mark, k: F.substring(mark, k * DIGITS + 1, F.lit(DIGITS))
        same = F.size(F.filter(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda k: pair(one, k) == pair(other, k))) / BINS
        chance = 16.0**-DIGITS
        return F.when(one == other, 1.0).when((one == "") | (other == ""), 0.0).otherwise(
            F.greatest(F.lit(0.0), (same - chance) / (1 - chance)))

    return _let(F.struct(one.alias("one"), other.alias("other")), lambda pair: share(pair["one"], pair["other"]))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """doc_id, n_chars and ``fingerprint`` of the whole text of every document.

    Repeated rows and null ids are rows like all others; other columns are ignored; an empty table
    gives an empty result.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select("doc_id", F.length(text).cast("long").alias("n_chars"), fingerprint(text).alias("fingerprint"))
