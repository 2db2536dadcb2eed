"""Bottom-k sketches of documents: the ``k`` smallest hashes of their word shingles.

Sketches are sorted arrays of non-negative longs. The sketch of several parts
follows from the parts' sketches, and sketches alone estimate the number of
distinct shingles, resemblance and containment.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.batches import map_batches, utf8
from quarry.llm.word_hashes import SequenceHasher, shingle_hashes, word_hashes

K = 64
WIDTH = 5
HASHES = float(1 << 63)


def with_sketches(df: DataFrame, sketches: dict[str, str], k: int = K, width: int = WIDTH,
                  drop: tuple[str, ...] = ()) -> DataFrame:
    """Add bottom-``k`` sketches of texts' ``width``-word shingles, repeats counting once;
    ``sketches`` maps text columns to the names of their sketches.

    A shorter text is one shingle; null texts and those without words have an empty
    sketch. Equal texts have equal sketches in every run. Existing columns with the
    added names are replaced.
    """
    def start():
        hasher = SequenceHasher()

        def sketch(texts):
            words, firsts = word_hashes(texts, hasher)
            hashes, at = shingle_hashes(words, firsts, width, hasher)
            hashes = (hashes >> np.uint64(1)).astype(np.int64)
            return [np.unique(hashes[a:b])[:k] for a, b in zip(at[:-1].tolist(), at[1:].tolist())]

        return lambda batch: [sketch(utf8(batch, column)) for column in sketches]

    return map_batches(df, list(sketches), ", ".join(f"`{name}` array<bigint>" for name in sketches.values()),
                       start, drop)


def merged(a: Column, b: Column, k: int = K) -> Column:
    """The sketch of two parts together."""
    return F.slice(F.array_sort(F.array_union(a, b)), 1, k)


def distinct_shingles(sketch: Column, k: int = K) -> Column:
    """Estimated number of distinct shingles; exact below ``k``."""
    return F.when(F.size(sketch) < k, F.size(sketch).cast("double")).otherwise(
        F.lit((k - 1) * HASHES) / F.element_at(sketch, k))


def resemblance(a: Column, b: Column, k: int = K) -> Column:
    """Estimated Jaccard similarity of the shingle sets, from 0 to 1; two empty ones have 1."""
    both = merged(a, b, k)
    return F.when(F.size(both) == 0, 1.0).otherwise(
        F.size(F.array_intersect(F.array_intersect(both, a), b)) / F.size(both))


def containment(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of the shingles of ``a`` that are also in ``b``, from 0 to 1."""
    shared = resemblance(a, b, k) * distinct_shingles(merged(a, b, k), k)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(a, k)))


def sketch_text(sketch: Column) -> Column:
    """The sketch as hexadecimal digits, 16 for each hash."""
    return F.array_join(F.transform(sketch, lambda h: F.lpad(F.hex(h), 16, "0")), "")
