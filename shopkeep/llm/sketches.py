"""Document fingerprints: bottom-k sketches of word shingles.

A sketch is the k smallest distinct hashes of a text's shingles in order. Sketches of parts merge
into that of the whole, and two sketches tell how much their texts have in common.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopkeep.llm.columns import let, words

SIZE = 128
SHINGLE = 5
HASHES = float(1 << 64)


def sketch(text: Column, size: int = SIZE, shingle: int = SHINGLE) -> Column:
    """array<long>: the sketch of a text. A text with fewer words has one shingle, all of them; a
    NULL text or one without words has an empty sketch."""

    def hashes(w: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(w) - (shingle - 1), F.lit(1)))
        return F.when(F.size(w) > 0, F.transform(starts, lambda i: F.xxhash64(F.slice(w, i, shingle)))).otherwise(F.array().cast("array<bigint>"))

    return _smallest(let(words(text), hashes), size)


def _smallest(hashes: Column, size: int) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, size)


def merge(a: Column, b: Column, size: int = SIZE) -> Column:
    """Sketch of two parts together."""
    return _smallest(F.concat(a, b), size)


def distinct_shingles(of: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles; exact for fewer than `size`."""
    share = (F.element_at(of, -1) / HASHES) + 0.5
    return F.when(F.size(of) < size, F.size(of).cast("double")).otherwise((size - 1) / share)


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of common shingles among all of both texts, 0 to 1; 1 for two empty texts."""
    common = lambda both: F.size(F.array_intersect(F.array_intersect(both, a), b)) / F.size(both)
    return F.when((F.size(a) == 0) & (F.size(b) == 0), F.lit(1.0)).otherwise(let(merge(a, b, size), common))


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the shingles of `a` that `b` has too, 0 to 1; 1 for an empty `a`."""
    shared = resemblance(a, b, size) * distinct_shingles(merge(a, b, size), size)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(shared / distinct_shingles(a, size), F.lit(1.0)))


def as_text(of: Column) -> Column:
    """A sketch as one string, 16 hex digits a hash."""
    return F.array_join(F.transform(of, lambda h: F.lpad(F.hex(h), 16, "0")), "")
