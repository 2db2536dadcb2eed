"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

A document's 64-bit fingerprint holds the majority bits of its shingles' hashes.
Bit masks built from the non-zero vectors of ``radius + 1`` bits split the
fingerprints into tables so that any two within the radius agree on all bits of
some mask: for at most ``radius`` differing bits there is always a vector that is
orthogonal to the vectors of all of them. No near pair is missed.

Fingerprints that share a table entry are linked through the points between them
instead of pair by pair, so a large group of copies costs its size and not its
square.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.batches import apart, map_batches, stored, utf8
from quarry.llm.components import component_roots

BITS = 64


def fingerprint(text: bytes, width: int = 3, seed: int = 42) -> int:
    """Majority bits of the XXH64 hashes of all ``width``-word shingles of the text,
    A-Z lower-cased; a shorter text is one shingle, no words give 0."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:-1]])[:max(len(words) - width + 1, 1)]
    ends = ends[min(width, len(words)) - 1:] - 1
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(starts), 1 << 15):
        part = np.array([digest(joined[a:b], seed) for a, b in
                         zip(starts[i:i + (1 << 15)].tolist(), ends[i:i + (1 << 15)].tolist())], ">u8")
        ones += np.unpackbits(part.view(np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, text_col: str = "text", width: int = 3, seed: int = 42,
                 drop: tuple[str, ...] = ()) -> DataFrame:
    """Add ``simhash`` (a signed long holding the 64 bits) to each row; null text has 0."""
    def start():
        return lambda batch: [[fingerprint(t, width, seed) for t in utf8(batch, text_col)]]
    return map_batches(docs, text_col, "simhash long", start, drop)


def covering_masks(radius: int) -> list[int]:
    """Masks of the bits to compare, such that any ``radius`` bits miss one of them all."""
    vectors = range(1, 1 << (radius + 1))
    own = [1 + bit % len(vectors) for bit in range(BITS)]
    return [sum(1 << bit for bit in range(BITS) if (own[bit] & v).bit_count() % 2) for v in vectors]


def _signed(x: int) -> int:
    return x - (1 << BITS) if x >> (BITS - 1) else x


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints (column ``simhash``) at most
    ``radius`` bits apart, enough of them to connect every such pair.

    Fingerprints alone in all their table entries have no partner. The others name
    the points up to half the radius away, changing only bits outside their mask;
    all fingerprints that name a point are within the radius of each other. At an odd
    radius they also name points one step further, to be linked to nearer ones only.
    """
    half = radius // 2
    masks = covering_masks(radius)
    free = [[1 << bit for bit in range(BITS) if not mask >> bit & 1] for mask in masks]
    steps = F.array(*[F.array(*[F.struct(F.lit(_signed(sum(c))).alias("bits"), F.lit(n).alias("n"))
                                for n in range(radius - half + 1) for c in combinations(own, n)])
                      for own in free])
    entries = (prints.select("simhash", F.posexplode(F.array(*[F.lit(_signed(m)) for m in masks]))
                             .alias("table", "mask"))
               .withColumn("entry", F.col("simhash").bitwiseAND(F.col("mask"))))
    shared = entries.groupBy("table", "entry").count().where("count > 1").drop("count")
    members = F.collect_set("simhash")  # at most the fingerprints within ``radius - half`` bits
    return (entries.join(shared, ["table", "entry"])
            .select("simhash", F.explode(F.element_at(steps, F.col("table") + 1)).alias("step"))
            .groupBy(F.col("simhash").bitwiseXOR(F.col("step.bits")).alias("point"))
            .agg(F.min(F.when(F.col("step.n") <= half, F.col("simhash"))).alias("a"), members.alias("near"))
            .where(F.col("a").isNotNull() & (F.size("near") > 1))
            .select("a", F.explode("near").alias("b")).where("a <> b").distinct())


def near_duplicate_groups(docs: DataFrame, radius: int = 2, width: int = 3, seed: int = 42,
                          text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``id_col``, ``simhash`` and ``component_id`` of every row.

    Rows whose fingerprints differ in at most ``radius`` bits are linked;
    ``component_id`` is the smallest id reachable over links, null if all are null.
    Equal texts are always together, as are all texts without words. Repeated rows
    are returned each.
    """
    rows = stored(fingerprints(docs.select(id_col, text_col), text_col, width, seed, (text_col,)), "simhash")
    return rows.join(fingerprint_groups(rows, radius, id_col), "simhash").select(
        id_col, "simhash", "component_id")


def fingerprint_groups(rows: DataFrame, radius: int, id_col: str) -> DataFrame:
    """The group of each distinct fingerprint: ``simhash``, ``root`` (a fingerprint of the
    group) and ``component_id``."""
    prints = rows.groupBy("simhash").agg(F.min(id_col).alias("least"))
    roots = component_roots(near_links(prints, radius), "a", "b")
    rooted = (prints.join(roots, prints["simhash"] == roots["node"], "left")
              .select("simhash", "least", F.coalesce("root", "simhash").alias("root")))
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    return rooted.join(least, "root").select("simhash", "root", "component_id")


def one_per_group(docs: DataFrame, radius: int = 2, width: int = 3, seed: int = 42,
                  text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` with one row of each near-duplicate group: that with the smallest
    id (null last). Of exact repeats of that row one stays."""
    def first_rows(docs: DataFrame, _: tuple[str, ...]) -> DataFrame:
        docs = docs.withColumn("key", F.xxhash64("id", "text"))
        rows = stored(fingerprints(docs.select("id", "key", "text"), "text", width, seed, ("text",)), "simhash")
        first = (rows.join(fingerprint_groups(rows, radius, "id"), "simhash").groupBy("root")
                 .agg(F.min(F.struct(F.col("id").isNull(), "id", "key")).alias("first"))
                 .select(F.col("first.key").alias("key")))
        return docs.join(first, "key", "left_semi").dropDuplicates(["key"])

    return apart(docs, {"text": text_col, "id": id_col}, (), first_rows)


def document_near_duplicates(spark, data_dir: str) -> DataFrame:
    """Fingerprint (16 hexadecimal digits) and near-duplicate group of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return near_duplicate_groups(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")
