"""Document fingerprints that subtract: invertible Bloom lookup sketches of text pieces.

A text is cut into pieces after words whose own hash says so, so words put in or taken out anywhere
change only the pieces around them. Cuts are frequent at the start and rarer further on: short
texts have several pieces, and long ones not too many. Each piece's digest is put
into three cells of a small table; a cell keeps a count and the XOR of its digests and of
their check values. Subtracting the sketches of two versions cancels the pieces they share.
A cell left with a single digest gives that digest away; taking it out of its other cells
uncovers more, until the sketch is empty and every differing piece is known. When this
gets stuck, too many pieces differ for the sketch, and a larger one is tried. A sample of the
digests tells which size to begin with.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word with the space after it; longer runs without a space are cut up.
WORD = r"\S{1,64}\s*|\s+"
# (words, one in how many ends a piece): every one of the first 4, a quarter up to the 32nd, then fewer.
CUTS = [(4, 1), (32, 4)]
LATER_CUTS = 16
BASE_WIDTH = 8  # cells in each of the three parts of a fingerprint
GROWTH = 4
MAX_GROWTHS = 10
CELLS_A_DIGEST = 4  # cells in each part that a subtracted sketch starts with, for each differing digest
PEEL_ROUNDS = 40
_CELL = "struct<cell:bigint,n:int,digest:bigint,check:bigint>"
_FOUND = "struct<only_left:array<bigint>,only_right:array<bigint>>"


def _let(value: Column, body) -> Column:
    """``body`` applied to ``value``, which is computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def piece_digests(text: Column) -> Column:
    """Distinct 64-bit digests of a text's pieces; NULL counts as empty."""

    def end(word: Column, i: Column) -> Column:
        one_in = F.lit(LATER_CUTS)
        for words, rate in reversed(CUTS):
            one_in = F.when(i < words, rate).otherwise(one_in)
        return F.when(F.pmod(F.xxhash64(word), one_in) == 0, i + 1)

    def digests(words: Column) -> Column:
        ends = F.filter(F.transform(words, end), lambda e: e.isNotNull())
        ends = F.filter(F.array_distinct(F.concat(ends, F.array(F.size(words)))), lambda e: e > 0)

        def digest(ends: Column) -> Column:
            def piece(e: Column, k: Column) -> Column:
                start = F.coalesce(F.get(ends, k - 1), F.lit(0))
                return F.xxhash64(F.slice(words, start + 1, e - start))

            return F.transform(ends, piece)

        return _let(ends, digest)

    return F.array_distinct(_let(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0)), digests))


def _check(digest: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(1), digest), 32)


def _entries(digests: Column, n: int, width: Column) -> Column:
    """The cells that a list of digests adds to, each with count ``n``."""

    def cells(d: Column) -> Column:
        def placed(h: Column) -> Column:
            return F.array(*[
                F.struct((F.pmod(F.shiftrightunsigned(h["place"], 21 * part), width) + width * part).alias("cell"),
                         F.lit(n).alias("n"), d.alias("digest"), h["check"].alias("check"))
                for part in range(3)
            ])

        return _let(F.struct(F.xxhash64(width, d).alias("place"), _check(d).alias("check")), placed)

    return F.flatten(F.transform(digests, cells))


def _summed(entries: Column) -> Column:
    """Entries added up by cell, in cell order, without the cells that cancel out."""

    def grouped(s: Column) -> Column:
        first = F.filter(
            F.transform(s, lambda e, i: F.when((i == 0) | (e["cell"] != F.get(s, i - 1)["cell"]), i)), lambda i: i.isNotNull())

        def cells(starts: Column) -> Column:
            def cell(start: Column, k: Column) -> Column:
                end = F.coalesce(F.get(starts, k + 1), F.size(s))
                return F.aggregate(
                    F.slice(s, start + 2, end - start - 1), F.get(s, start),
                    lambda a, e: F.struct(a["cell"].alias("cell"), (a["n"] + e["n"]).alias("n"),
                                          a["digest"].bitwiseXOR(e["digest"]).alias("digest"), a["check"].bitwiseXOR(e["check"]).alias("check")))

            return F.transform(starts, cell)

        return _let(first, cells)

    return F.filter(_let(F.sort_array(entries), grouped), lambda c: (c["n"] != 0) | (c["digest"] != 0) | (c["check"] != 0))


def sketch(digests: Column, width: Column) -> Column:
    """The non-empty cells of a sketch with three parts of ``width`` cells."""
    return _summed(_entries(digests, 1, width))


def fingerprint(text: Column, digests: Column) -> Column:
    """A text's sketch as a string: digest of the whole text, number of pieces, then the cells."""
    cells = F.transform(
        sketch(digests, F.lit(BASE_WIDTH).cast("bigint")),
        lambda c: F.concat_ws(".", c["cell"].cast("string"), c["n"].cast("string"), F.hex(c["digest"]), F.hex(c["check"])))
    return F.concat_ws("-", F.hex(F.xxhash64(F.coalesce(text, F.lit("")))), F.size(digests).cast("string"), F.array_join(cells, ","))


def _peeled(cells: Column, width: Column) -> Column:
    """Differing digests recovered from a subtracted sketch, or NULL if it gets stuck."""
    none = F.array().cast("array<bigint>")

    def state_of(cells: Column, left: Column, right: Column, open_: Column) -> Column:
        return F.struct(cells.alias("cells"), left.alias("only_left"), right.alias("only_right"), open_.alias("open"))

    def single(state: Column, n: int) -> Column:
        pure = F.filter(state["cells"], lambda c: (c["n"] == n) & (c["check"] == _check(c["digest"])))
        return F.array_distinct(F.transform(pure, lambda c: c["digest"]))

    def peel(state: Column, _: Column) -> Column:
        def without(found: Column) -> Column:
            left, right = found["left"], found["right"]
            rest = _summed(F.concat(state["cells"], _entries(left, -1, width), _entries(right, 1, width)))
            taken = state_of(rest, F.concat(state["only_left"], left), F.concat(state["only_right"], right), F.lit(True))
            stuck = state_of(state["cells"], state["only_left"], state["only_right"], F.lit(False))
            return F.when(F.size(left) + F.size(right) == 0, stuck).otherwise(taken)

        found = F.struct(single(state, 1).alias("left"), single(state, -1).alias("right"))
        return F.when(state["open"] & (F.size(state["cells"]) > 0), _let(found, without)).otherwise(state)

    end = F.aggregate(F.sequence(F.lit(1), F.lit(PEEL_ROUNDS)), state_of(cells, none, none, F.lit(True)), peel)
    return _let(end, lambda s: F.when(F.size(s["cells"]) == 0, F.struct(s["only_left"].alias("only_left"), s["only_right"].alias("only_right"))))


def _first_growth(left: Column, right: Column) -> Column:
    """How often a fingerprint-sized sketch must grow to hold the difference, by an eighth of the digests."""
    a, b = (F.filter(side, lambda d: F.pmod(d, F.lit(8)) == 0) for side in (left, right))
    differing = F.greatest(8 * (F.size(F.array_except(a, b)) + F.size(F.array_except(b, a))), F.abs(F.size(left) - F.size(right)), F.lit(1))
    # Empty cells cost nothing here, and with this many most digests come out in the first round.
    return F.ceil(F.log(float(GROWTH), differing * CELLS_A_DIGEST / BASE_WIDTH))


def differing_pieces(left: Column, right: Column) -> Column:
    """Digests found on one side only, from the difference of two sketches.

    Sketches start at the size that a sample of the digests calls for and grow fourfold, with new
    cell choices, while they cannot be decoded; a size is only computed when the one before
    it failed.
    """

    def attempt(found: Column, growth: Column) -> Column:
        width = (F.lit(BASE_WIDTH) * F.pow(F.lit(GROWTH), growth)).cast("bigint")
        cells = _let(width, lambda w: _peeled(_summed(F.concat(_entries(left, 1, w), _entries(right, -1, w))), w))
        return F.coalesce(found, cells)

    def grown(first: Column) -> Column:
        sizes = F.sequence(F.least(F.greatest(first, F.lit(0)), F.lit(MAX_GROWTHS)).cast("int"), F.lit(MAX_GROWTHS))
        return F.aggregate(sizes, F.lit(None).cast(_FOUND), attempt)

    return _let(_first_growth(left, right), grown)


def likeness(left: Column, right: Column, difference: Column) -> Column:
    """Share of pieces in both versions, from 0 (none) to 1 (all, or both without pieces)."""
    total = F.size(left) + F.size(right)
    # Bound once: an expression named twice in a branch would be computed twice.
    differing = _let(difference, lambda d: F.size(d["only_left"]) + F.size(d["only_right"]))
    return F.when(total == 0, 1.0).otherwise((total - differing) / total)


def compare_versions(pairs: DataFrame, old: str, new: str) -> DataFrame:
    """Fingerprints of two text columns and what differs between them.

    Adds nothing to ``pairs`` but returns (pair, fingerprint_old, fingerprint_new, only_old,
    only_new, likeness), where ``pair`` holds all columns of ``pairs``, whatever their names.
    NULL texts count as empty; repeated pieces count once.
    """
    read = pairs.select(F.struct("*").alias("pair"), piece_digests(F.col(old)).alias("a"), piece_digests(F.col(new)).alias("b"))
    compared = read.withColumn("difference", differing_pieces(F.col("a"), F.col("b")))
    return compared.select(
        "pair", fingerprint(F.col(f"pair.{old}"), F.col("a")).alias("fingerprint_old"),
        fingerprint(F.col(f"pair.{new}"), F.col("b")).alias("fingerprint_new"),
        F.col("difference.only_left").alias("only_old"), F.col("difference.only_right").alias("only_new"),
        likeness(F.col("a"), F.col("b"), F.col("difference")).alias("likeness"))
