"""Fingerprints of documents as multisets of paragraphs.

A paragraph is a line. Each contributes a wide vector of hashed numbers, and a
document's fingerprint is the sum of its paragraphs' vectors, every number modulo
a power of two. So the order of paragraphs does not matter, and adding or taking
away a paragraph adds or subtracts its vector: ``combined`` and ``without`` do so
without the document's text.

The vector's first two numbers are hashes of the whole paragraph (62 bits each);
they decide equality. The others count its sentences and, in 120 lanes, those whose
hash has a certain bit set. Sums of such random bits keep the angle between two
documents' multisets of sentences, which gives ``likeness``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from .tables import once

# Two lanes of 31 bits in one number: 30 bits of count and one that takes the carry. A lane reads
# a surplus of up to 536 million sentences right, more than a text in one row can have.
LANE_BITS, LANES, NUMBERS = 31, 2, 60
LOW_BITS = sum(1 << (LANE_BITS * lane) for lane in range(LANES))
LANE_MODULUS = 1 << (LANE_BITS - 1)
LANE_MASK = LOW_BITS * (LANE_MODULUS - 1)
WIDE_MASK = (1 << 62) - 1

MASKS = [WIDE_MASK] * 3 + [LANE_MASK] * NUMBERS

# Sentences are first counted in runs, six narrow lanes to a number, which takes a third of the
# additions. A run is as long as a narrow lane can count.
NARROW_BITS, SHIFTS = 10, 10
RUN = (1 << NARROW_BITS) - 1
NARROW_LOW_BITS = sum(1 << (NARROW_BITS * lane) for lane in range(6))


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda total, x: (total + x.bitwiseAND(WIDE_MASK)).bitwiseAND(WIDE_MASK))


def _bit_counts(sentences: Column, hashed: Callable[[Column], Column]) -> Column:
    """For 60 bits, how many of the ``sentences`` have them set in their hash; two counts to a number."""
    shifts = F.array(*[F.lit(k) for k in range(SHIFTS)])

    def add(counts: Column, s: Column) -> Column:
        return once(
            hashed(s),
            lambda h: F.zip_with(counts, shifts, lambda count, k: count + F.call_function("shiftright", h, k).bitwiseAND(NARROW_LOW_BITS)),
        )

    def widened(x: Column) -> Column:
        """The six counts in ``x``, each with the one three lanes above it."""
        pairs = [F.shiftright(x, NARROW_BITS * lane) for lane in range(3)]
        return F.array(*[p.bitwiseAND(RUN) + F.shiftleft(p.bitwiseAND(RUN << (3 * NARROW_BITS)), LANE_BITS - 3 * NARROW_BITS) for p in pairs])

    def add_run(total: Column, first: Column) -> Column:
        run = F.aggregate(F.slice(sentences, first, RUN), F.array_repeat(F.lit(0).cast("long"), SHIFTS), add)
        return F.zip_with(total, F.flatten(F.transform(run, widened)), lambda x, y: (x + y).bitwiseAND(LANE_MASK))

    runs = F.sequence(F.lit(1), F.size(sentences), F.lit(RUN))
    return F.aggregate(runs, F.array_repeat(F.lit(0).cast("long"), 3 * SHIFTS), add_run)


def fingerprint(text: Column) -> Column:
    """The fingerprint of ``text`` as an array of numbers; null counts as the empty text.

    An empty text is one empty paragraph. Texts with the same paragraphs in another
    order, and only those, have the same fingerprint, short of a hash collision. A
    sentence ends with its line or with a full stop and a space.
    """
    text = F.coalesce(text, F.lit(""))
    paragraphs = once(
        F.split(text, "\n"),
        lambda ps: F.array(
            _sum(F.transform(ps, lambda p: F.xxhash64(p))), _sum(F.transform(ps, lambda p: F.xxhash64(F.lit(1), p)))
        ),
    )
    sentences = once(
        F.split(F.replace(text, F.lit(". "), F.lit("\n")), "\n"),
        lambda ss: F.concat(
            F.array(F.size(ss).cast("long")),
            _bit_counts(ss, lambda s: F.xxhash64(s)),
            _bit_counts(ss, lambda s: F.xxhash64(F.lit(1), s)),
        ),
    )
    return F.concat(paragraphs, sentences)


def _masked(numbers: Column) -> Column:
    return F.zip_with(numbers, F.array(*[F.lit(m).cast("long") for m in MASKS]), lambda x, m: x.bitwiseAND(m))


def combined(a: Column, b: Column) -> Column:
    """Fingerprint of all paragraphs of two fingerprinted texts together."""
    return _masked(F.zip_with(a, b, lambda x, y: x + y))


def without(a: Column, b: Column) -> Column:
    """Fingerprint of what is left of ``a`` when the paragraphs of ``b``, all in ``a``, are taken away."""
    # The carry bits, set before subtracting, keep a lane from borrowing of the next.
    carries = F.array(*[F.lit(0 if m == WIDE_MASK else LOW_BITS * LANE_MODULUS).cast("long") for m in MASKS])
    return _masked(F.zip_with(F.zip_with(a, carries, lambda x, c: x + c), b, lambda x, y: x - y))


def as_text(numbers: Column) -> Column:
    """A fingerprint as a string of hexadecimal digits, 16 for each number."""
    return F.array_join(F.transform(numbers, lambda x: F.lpad(F.hex(x), 16, "0")), "")


def _directions(numbers: Column) -> Column:
    """Each lane's surplus of set over unset bits, modulo the lane's modulus, around 0."""
    half = LANE_MODULUS // 2
    lanes = F.flatten(
        F.transform(
            F.slice(numbers, 4, NUMBERS),
            lambda x: F.array(*[F.shiftright(x, LANE_BITS * i).bitwiseAND(LANE_MODULUS - 1) for i in range(LANES)]),
        )
    )
    return F.transform(lanes, lambda v: (F.pmod(2 * v - numbers[2] + half, F.lit(LANE_MODULUS)) - half).cast("double"))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of sentences that two fingerprinted texts have in common, 0 to 1.

    Twice the inner product over the sum of both squares: 1 for equal fingerprints,
    about 0 for texts without a common sentence (standard error 0.09).
    """
    sums = F.aggregate(
        F.zip_with(_directions(a), _directions(b), lambda x, y: F.struct((2 * x * y).alias("both"), (x * x + y * y).alias("all"))),
        F.struct(F.lit(0.0).alias("both"), F.lit(0.0).alias("all")),
        lambda s, x: F.struct((s["both"] + x["both"]).alias("both"), (s["all"] + x["all"]).alias("all")),
        lambda s: F.when(s["all"] > 0, s["both"] / s["all"]).otherwise(0.0),
    )
    return F.when(a == b, 1.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), sums)))
