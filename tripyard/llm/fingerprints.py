"""Document fingerprints that tell which paragraphs differ: invertible Bloom lookup sketches.

A text is the set of its paragraph digests. Each digest is folded by exclusive or into three cells of a small table.
Subtracting the tables of two versions cancels what they share; peeling the cells that hold a single digest then
recovers the digests that differ. If cells are left over, the comparison is repeated with more cells: the digests are
dealt to parts with a table each, and the tables of parts that fail again grow. All of it is column expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A paragraph ends at a line end, or after a word whose hash is a multiple of 12: such places depend on no punctuation and
# on nothing before them, so they stay where they are when other words change. Letters of scripts without spaces are words.
# Repeated words and long strings may have no such place: what is left is cut every 100 characters.
# These are Thai and Lao, Burmese, Khmer, Japanese and Chinese, as ranges, which are found faster than names of scripts.
_WORD_END = (
    r"(?<=[\s\x{E00}-\x{EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}\x{20000}-\x{3FFFF}])"
)
_WORDS_A_PARAGRAPH = 12
_CHECK = 0xFFFF  # the bits of a digest that are a check sum of the others: they tell one digest from several folded into one
_SLOTS = 8  # cells in each of the three ranges of the smallest table
_LARGER = (8, 32, 256, 4096)  # the same for the tables of a part, tried in turn
_PEELING_ROUNDS = 10
_DIGESTS_A_PART = 7


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _check_sum(value: Column) -> Column:
    return F.xxhash64(value.bitwiseAND(~_CHECK)).bitwiseAND(_CHECK)


def digests(text: Column) -> Column:
    """The distinct paragraph digests of a text; a null or empty text has none."""
    words = F.split(F.coalesce(text, F.lit("")), _WORD_END)
    cut = F.transform(words, lambda word: F.when(
        F.xxhash64(F.rtrim(word)) % _WORDS_A_PARAGRAPH == 0, F.concat(word, F.lit("\n"))
    ).otherwise(word))
    found = F.regexp_extract_all(F.array_join(cut, ""), F.lit(r"[^\n]{1,100}"), F.lit(0))
    hashes = F.transform(found, lambda paragraph: F.xxhash64(paragraph))
    return F.array_distinct(F.transform(hashes, lambda value: value.bitwiseAND(~_CHECK).bitwiseOR(_check_sum(value))))


def _slot(digest: Column, third: int, slots: int) -> Column:
    """The cell of a digest in one third of the table: each third looks at other bits."""
    return F.shiftright(digest, 16 + 13 * third).bitwiseAND(slots - 1)


def _folded(cells: Column, found: Column, third: int, slots: int) -> Column:
    """One third of a table with more digests folded in; folding in a digest again takes it out."""
    return F.transform(cells, lambda cell, place: F.aggregate(found, cell, lambda total, digest: F.when(
        _slot(digest, third, slots) == place, total.bitwiseXOR(digest)
    ).otherwise(total)))


def table(found: Column, slots: int = _SLOTS) -> Column:
    """The three ranges of cells of a sketch."""
    empty = F.array_repeat(F.lit(0).cast("long"), slots)
    return F.struct(*[_folded(empty, found, third, slots).alias(f"cells{third}") for third in range(3)])


def peeled(left: Column, right: Column, slots: int = _SLOTS) -> Column:
    """The digests that differ between two tables of one size; null if peeling gets stuck."""
    names = [f"cells{third}" for third in range(3)]
    start = F.struct(
        *[F.zip_with(left[name], right[name], lambda a, b: a.bitwiseXOR(b)).alias(name) for name in names],
        F.array().cast("array<long>").alias("found"), F.lit(True).alias("more"),
    )

    def single(state: Column, third: int) -> Column:
        return F.filter(state[names[third]], lambda cell, place: (
            (cell != 0) & (_slot(cell, third, slots) == place) & (_check_sum(cell) == cell.bitwiseAND(_CHECK))
        ))

    def peel(state: Column, _: Column) -> Column:
        singles = F.array_distinct(F.concat(*[single(state, third) for third in range(3)]))
        return F.when(state["more"], _bound(singles, lambda digests_: F.struct(
            *[_folded(state[name], digests_, third, slots).alias(name) for third, name in enumerate(names)],
            F.concat(state["found"], digests_).alias("found"), (F.size(digests_) > 0).alias("more"),
        ))).otherwise(state)

    def result(state: Column) -> Column:
        empty = F.forall(F.concat(*[state[name] for name in names]), lambda cell: cell == 0)
        # Several digests that pass for one by chance are taken out twice: such a result does not count.
        return F.when(empty & (F.size(F.array_distinct(state["found"])) == F.size(state["found"])), state["found"])

    return F.aggregate(F.sequence(F.lit(1), F.lit(_PEELING_ROUNDS)), start, peel, result)


def sketch(text: Column) -> Column:
    """What comparisons need of a text: its paragraph digests and their smallest table."""
    return _bound(digests(text), lambda found: F.struct(found.alias("digests"), table(found).alias("cells")))


def _dealt(pair: Column, count: Column) -> Column:
    """The digests ``a`` and ``b`` of two texts in ``count`` parts by their remainders."""

    def part(number: Column) -> Column:
        return F.struct(*[
            F.filter(pair[side], lambda digest: F.pmod(digest, count) == number).alias(side) for side in ("a", "b")
        ])

    return F.transform(F.sequence(F.lit(0).cast("long"), count - 1), part)


def _part_differing(part: Column) -> Column:
    """The digests that differ in one part: tables grow until peeling succeeds.

    Two digests that share their cells in the largest table as well, which takes 36 equal bits, are compared directly.
    """
    a, b = part["a"], part["b"]
    tries = [
        _bound(F.struct(table(a, slots).alias("a"), table(b, slots).alias("b")), lambda t: peeled(t["a"], t["b"], slots))
        for slots in _LARGER
    ]
    return F.coalesce(*tries, F.concat(F.array_except(a, b), F.array_except(b, a)))


def differing(left: Column, right: Column) -> Column:
    """The paragraph digests that only one of two texts has, recovered from their sketches, in no special order.

    The smallest tables are tried first. On failure the digests are dealt to parts of about seven, in two steps by
    odd numbers next to each other, so that the work does not grow with the square of the length. Pass columns that
    hold sketches: an expression would be evaluated anew for every use.
    """
    both = F.struct(left["digests"].alias("a"), right["digests"].alias("b"))
    parts = (F.size(left["digests"]) + F.size(right["digests"])) / _DIGESTS_A_PART
    odd = F.floor(F.sqrt(parts) / 2) * 2 + 1
    larger = _bound(odd, lambda count: F.flatten(F.transform(
        _dealt(both, count), lambda pair: F.flatten(F.transform(_dealt(pair, count + 2), _part_differing))
    )))
    return F.coalesce(peeled(left["cells"], right["cells"]), larger)


def likeness(left: Column, right: Column) -> Column:
    """Share of paragraphs that two sketched texts have in common, from 0 to 1; two empty texts are alike."""
    total = F.size(left["digests"]) + F.size(right["digests"])
    return F.when(total == 0, 1.0).otherwise(1 - F.size(differing(left, right)) / total)


def fingerprint(of: Column) -> Column:
    """The smallest table of a sketched text as a string: equal texts have equal fingerprints."""
    cells = F.concat(*[of["cells"][f"cells{third}"] for third in range(3)])
    return F.array_join(F.transform(cells, lambda cell: F.hex(cell)), ".")
