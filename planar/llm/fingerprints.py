"""Short fingerprints of texts by one-permutation min-hashing, as plain column expressions.

Every shingle of five neighbouring words is hashed once. The upper bits of a hash name
one of ``BINS`` bins, and a bin keeps its smallest hash. A bin that no shingle reached
borrows from another: each bin has its own random order of all bins and takes the first
one in use, so that two texts with the same bins in use borrow alike (optimal
densification). Only ``BITS`` low bits of every bin are stored, packed into longs.

The share of equal bins of two fingerprints estimates the overlap of their shingle sets.
Bins of unlike texts still agree once in 2^BITS times; :func:`likeness` takes that out.

Everything here is built from Spark's own functions, so fingerprints are made where the
rows are, in one pass and without a shuffle. A text is held in memory as an array of words.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
BIN_BITS = 8
BINS = 1 << BIN_BITS
BITS = 4
#: Bins asked in turn by an empty bin before it looks at all bins in use.
PROBES = 8

_BIN_SHIFT = 64 - BIN_BITS
_PER_LONG = 64 // BITS
_LOWEST_BITS = sum(1 << (BITS * i) for i in range(_PER_LONG))
#: Sorts behind every hash of its bin and is odd, while hashes are made even.
_EMPTY = [((b << _BIN_SHIFT) | ((1 << _BIN_SHIFT) - 1)) for b in range(-BINS // 2, BINS // 2)]


def _bound(value: Column, body) -> Column:
    """``body(value)`` with ``value`` worked out once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _shingle_hashes(words: Column) -> Column:
    """One even hash for each five neighbouring words; fewer words make one shingle, none make none."""
    last = F.greatest(F.size(words) - SHINGLE_WORDS, F.lit(0))
    hashes = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(SHINGLE_WORDS))).bitwiseAND(-2))
    return F.when(F.size(words) > 0, hashes)


def _bins(hashes: Column) -> Column:
    """The smallest hash of every bin, in order; null where no shingle fell."""
    in_order = F.sort_array(F.concat(hashes, F.array(*(F.lit(e).cast("long") for e in _EMPTY))))
    bin_of = lambda h: F.shiftright(h, _BIN_SHIFT)
    smallest = _bound(in_order, lambda s: F.filter(s, lambda h, i: (i == 0) | (bin_of(h) != bin_of(F.get(s, i - 1)))))
    return F.transform(smallest, lambda h: F.when(h.bitwiseAND(1) == 0, h))


def _filled(bins: Column) -> Column:
    """``bins`` with every null replaced by the first bin in use in the order of its place."""
    in_use = F.filter(F.transform(bins, lambda b, i: F.struct(i.alias("i"), b.alias("b"))), lambda s: s["b"].isNotNull())

    def fill(used: Column) -> Column:
        def borrow(own: Column, place: Column) -> Column:
            asked = [F.get(bins, F.xxhash64(place, F.lit(k)).bitwiseAND(BINS - 1).cast("int")) for k in range(PROBES)]
            nearest = F.array_min(F.transform(used, lambda s: F.struct(F.xxhash64(place, s["i"], F.lit("rest")).alias("h"), s["b"].alias("b"))))["b"]
            return F.coalesce(own, *asked, nearest)
        return F.transform(bins, borrow)

    return _bound(in_use, fill)


def _packed(bins: Column) -> Column:
    """The low bits of every bin's hash, mixed with its place so that bins that share a hash still differ by chance alone."""
    low = F.transform(bins, lambda h, place: F.xxhash64(h, place).bitwiseAND((1 << BITS) - 1))
    pack = lambda b, first: reduce(lambda packed, k: F.shiftleft(packed, BITS).bitwiseOR(F.get(b, first + k)), range(1, _PER_LONG), F.get(b, first))
    return _bound(low, lambda b: F.transform(F.sequence(F.lit(0), F.lit(BINS - 1), F.lit(_PER_LONG)), lambda first: pack(b, first)))


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text as an array of longs; empty for a null text or one without words.

    Equal texts have equal fingerprints, as have texts that differ in white space only.
    """
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    made = _bound(words, lambda w: _bound(_shingle_hashes(w), lambda h: F.when(h.isNotNull(), _bound(_bins(h), lambda b: _packed(_filled(b))))))
    return F.coalesce(made, F.array().cast("array<long>"))


def as_text(prints: Column) -> Column:
    """A fingerprint as lowercase hex digits; the empty one as the empty string."""
    return F.lower(F.array_join(F.transform(prints, lambda p: F.lpad(F.hex(p), 16, "0")), ""))


def likeness(a: Column, b: Column) -> Column:
    """Estimated overlap of the shingle sets behind two fingerprints, from 0 to 1.

    Texts without words are wholly alike among themselves and unlike all others.
    """
    def equal_bins(p: Column, q: Column) -> Column:
        differing = reduce(lambda d, k: d.bitwiseOR(F.shiftrightunsigned(d, k)), [1 << i for i in range(BITS.bit_length() - 1)], p.bitwiseXOR(q))
        return _PER_LONG - F.bit_count(differing.bitwiseAND(_LOWEST_BITS))

    same = F.aggregate(F.zip_with(a, b, equal_bins), F.lit(0), lambda total, n: total + n)
    chance = 1 / (1 << BITS)
    estimate = (same / BINS - chance) / (1 - chance)
    return F.when((F.size(a) == 0) | (F.size(b) == 0), (F.size(a) == F.size(b)).cast("double")).otherwise(F.greatest(estimate, F.lit(0.0)))
