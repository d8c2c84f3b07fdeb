"""Compare versions of a document by sketches of its paragraphs.

A sketch is an invertible Bloom lookup table over paragraph digests: blocks of 24 cells,
three rows of eight. A digest goes into one block and there into one cell of each row, as
a count, an exclusive-or of digests and one of check sums. Subtracting two sketches
cancels what both versions have. A cell left with a single digest gives it away, and
taking that out of its other cells uncovers more. If some stay hidden, the comparison is
repeated with four times as many blocks.

The sketches are SQL expressions over one row, so nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A paragraph is a line. A longer one is cut every 200 to 600 characters: after a sentence, else after a mark, a space or at the limit.
_LONG = r"[^\n]{200,600}?"
PARAGRAPH = rf"{_LONG}(?:[.!?](?=\s|$)|[。！？])|{_LONG}[,;:)}}、，；]|{_LONG}\s|[^\n]{{1,600}}"
#: Rounds of uncovering digests in one block.
ROUNDS = 8
#: The last size that is tried has 4 to this power blocks.
LARGEST = 10

_EMPTY = "struct(0 as count, 0L as digest, 0L as check)"
#: A bit for each cell of a block.
_BITS = f"array({', '.join(str(1 << c) for c in range(24))})"


def _let(name: str, value: str, body: str) -> str:
    """``body``, in which ``name`` stands for a value that is computed once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _digests(text: str) -> str:
    """Distinct digests of the paragraphs; none for a null or blank text."""
    found = f"regexp_extract_all(coalesce({text}, ''), r'{PARAGRAPH}', 0)"
    return f"array_distinct(transform(filter({found}, p -> trim(p) != ''), p -> xxhash64(trim(p))))"


def _check(digest: str, size: str) -> str:
    """32 bits that place a digest and prove that a cell holds it alone; others for each size."""
    return f"(xxhash64({digest}, {size}) & 4294967295)"


def _places(check: str) -> str:
    """The digest's cells in its block, as a bit for each."""
    rows = (f"shiftleft({1 << 8 * row}, cast(shiftright({check}, {3 * row}) & 7 as int))" for row in range(3))
    return f"({' | '.join(rows)})"


def _marked(digests: str, size: str) -> str:
    """The digests with their check sums and cells for a sketch of this size."""
    parts = f"struct(d as digest, k as check, {_places('k')} as places)"
    return f"transform({digests}, d -> {_let('k', _check('d', size), parts)})"


def _dealt(marked: str, size: str) -> str:
    """The digests of each of the 4 to the power ``size`` blocks, dealt out by two more bits at a time."""
    quarter = "filter(g, m -> shiftright(m.check, 7 + 2 * level) & 3 = q)"
    parts = f"flatten(transform(groups, g -> transform(array(0, 1, 2, 3), q -> {quarter})))"
    return f"aggregate(sequence(1, 10), array({marked}), (groups, level) -> if(level > {size}, groups, {parts}))"


def _cells(own: str) -> str:
    """The cells of a block with the digests ``own``."""
    added = "struct(a.count + 1 as count, a.digest ^ m.digest as digest, a.check ^ m.check as check)"
    cell = f"aggregate(own, {_EMPTY}, (a, m) -> if(m.places & c != 0, {added}, a))"
    return _let("own", own, f"transform({_BITS}, c -> {cell})")


def _uncover(cells: str, size: str) -> str:
    """How many digests a block of subtracted cells holds; null if some stay hidden."""
    alone = f"filter(s.cells, x -> abs(x.count) = 1 and x.check = {_check('x.digest', size)})"
    alone = f"transform(array_distinct({alone}), x -> struct(x.count, x.digest, x.check, {_places('x.check')} as places))"
    removed = "struct(a.count - p.count as count, a.digest ^ p.digest as digest, a.check ^ p.check as check)"
    rest = f"zip_with(s.cells, {_BITS}, (x, c) -> aggregate(pure, x, (a, p) -> if(p.places & c != 0, {removed}, a)))"
    found = f"struct({rest} as cells, s.found + size(pure) as found, true as more)"
    step = _let("pure", alone, f"if(size(pure) = 0, struct(s.cells as cells, s.found as found, false as more), {found})")
    begin = f"struct({cells} as cells, 0 as found, true as more)"
    end = f"aggregate(sequence(1, {ROUNDS}), {begin}, (s, r) -> if(s.more, {step}, s))"
    return _let("e", end, "if(exists(e.cells, x -> x.count != 0 or x.digest != 0), null, e.found)")


def _differences(old: str, new: str) -> str:
    """Number of digests that only one version has."""
    cell = "struct(x.count - y.count as count, x.digest ^ y.digest as digest, x.check ^ y.check as check)"
    left = f"zip_with({_cells('b.u')}, {_cells('b.v')}, (x, y) -> {cell})"
    # null once a block keeps digests hidden; the blocks after it aren't computed
    blocks = f"zip_with({_dealt(_marked(old, 'size'), 'size')}, {_dealt(_marked(new, 'size'), 'size')}, (u, v) -> struct(u, v))"
    tried = f"aggregate({blocks}, 0, (n, b) -> if(n is null, null, n + {_uncover(left, 'size')}))"
    tries = f"aggregate(sequence(0, {LARGEST}), -1, (seen, size) -> if(seen >= 0, seen, coalesce({tried}, -1)))"
    return _let("found", tries, f"if(found < 0, size({old}) + size({new}), found)")


def likeness(old: str, new: str) -> str:
    """SQL for the share of paragraphs that two texts have in common, from the difference of their sketches.

    ``old`` and ``new``: SQL expressions. The share is of all distinct paragraphs of both,
    1 if neither has any.
    """
    share = "(size(o) + size(n) - differ) / (size(o) + size(n) + differ)"
    share = _let("differ", _differences("o", "n"), f"if(size(o) + size(n) = 0, 1D, {share})")
    return _let("o", _digests(old), _let("n", _digests(new), share))


def fingerprint(text: str) -> str:
    """SQL for the smallest sketch of a text in hexadecimal: 24 cells of 4, 16 and 8 digits."""
    cell = "concat(lpad(hex(c.count), 4, '0'), lpad(hex(c.digest), 16, '0'), lpad(hex(c.check), 8, '0'))"
    return f"lower(array_join(transform({_cells(_marked(_digests(text), '0'))}, c -> {cell}), ''))"


def compare_versions(versions: DataFrame, old: str, new: str) -> DataFrame:
    """Add fingerprint, new_fingerprint and likeness (0 to 1) of the texts in columns ``old`` and ``new``.

    Null and blank texts have no paragraphs. Repeated paragraphs count once, and their
    order doesn't matter. Columns of these names are replaced.
    """
    return versions.withColumns(
        {
            "fingerprint": F.expr(fingerprint(f"`{old}`")),
            "new_fingerprint": F.expr(fingerprint(f"`{new}`")),
            "likeness": F.expr(likeness(f"`{old}`", f"`{new}`")),
        }
    )
