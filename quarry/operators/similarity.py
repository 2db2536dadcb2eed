"""Item-to-item similarity over co-ratings.

For two items the score is a cosine restricted to the users who rated both:
``sum(x*y) / (sqrt(sum(x*x)) * sqrt(sum(y*y)))`` where all three sums run over
co-ratings only. Rows are not merged: a user with ``a`` rows for item A and
``b`` rows for item B contributes ``a*b`` co-ratings.

Scale notes
-----------
* Rows are first reduced to one row per (user, item) holding the row count,
  the sum and the sum of squares. The pair sums are bilinear, so they can be
  rebuilt exactly from these three numbers; repeated rows never multiply the
  join.
* These rows are written once as Parquet below the shared folder, so the raw
  ratings are scanned and aggregated once.
* Items are hashed into blocks, and each pair of blocks is one group. All
  co-ratings of an item pair meet in one group, which adds them up on the spot:
  only ratings are shuffled, never pairs. There are many more pairs than ratings.
* A user's ratings go only to groups where they form pairs. However many blocks
  there are, at most two ratings are sent for each co-rating. Ratings travel in
  compressed lists, user by user and without the users' ids.
* A group goes through its pairs some at a time. Its memory follows the rows of
  two blocks (``block_size`` each), however many pairs they form. It holds them
  in the narrowest number types.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from itertools import combinations_with_replacement, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quarry.session import fresh_path
from quarry.sinks.files import materialize

BLOCK_ROWS = 16_000_000
BATCH_ROWS = 250_000
CHUNK_PAIRS = 2_000_000
STATS = ["u", "i", "c", "s", "q"]
VALUES = [*STATS[1:], "new"]


def item_stats(ratings: DataFrame, user: str = "user_id", item: str = "movie_id", value: str = "rating") -> DataFrame:
    """Per user ``u`` and item ``i``: number, sum and sum of squares of the values that are not null."""
    return (ratings
            .where(F.col(value).isNotNull())
            .groupBy(F.col(user).alias("u"), F.col(item).alias("i"))
            .agg(F.count(F.lit(1)).alias("c"),
                 F.sum(F.col(value).cast("bigint")).alias("s"),
                 F.sum(F.col(value).cast("bigint") * F.col(value).cast("bigint")).alias("q")))


def co_rating_sums(ratings: DataFrame, user: str = "user_id", item: str = "movie_id",
                   value: str = "rating", block_size: int = BLOCK_ROWS) -> DataFrame:
    """Per unordered item pair (``item_1 < item_2``): co-rating count and the
    three sums ``sxy``, ``sxx``, ``syy``. Rows with a null value are ignored."""
    stats = materialize(item_stats(ratings, user, item, value), fresh_path(ratings.sparkSession, "co_rating_stats"))
    return sums_within(stats, block_size)


def sums_within(stats: DataFrame, block_size: int = BLOCK_ROWS) -> DataFrame:
    """The sums of :func:`co_rating_sums` from stored :func:`item_stats`."""
    return _sums(stats.select(*STATS, F.lit(True).alias("new")), True, block_size)


def sums_between(added: DataFrame, earlier: DataFrame, block_size: int = BLOCK_ROWS) -> DataFrame:
    """The same sums over pairs of one row in ``added`` and one in ``earlier``, both stored :func:`item_stats`."""
    return _sums(_marked(added, earlier), False, block_size)


def sums_added(added: DataFrame, earlier: DataFrame, block_size: int = BLOCK_ROWS) -> DataFrame:
    """What ``added`` rows bring to the sums: their pairs with each other and with ``earlier`` ones."""
    return _sums(_marked(added, earlier), True, block_size)


def _marked(added: DataFrame, earlier: DataFrame) -> DataFrame:
    return (added.select(*STATS, F.lit(True).alias("new"))
            .unionByName(earlier.select(*STATS, F.lit(False).alias("new"))))


def _sums(stats: DataFrame, among_new: bool, block_size: int) -> DataFrame:
    """Sums per item pair over pairs of a new row and an earlier one and, with ``among_new``, of two new rows."""
    stats = (stats.where(F.col("u").isNotNull() & F.col("i").isNotNull())
             .select("u", "i", *[F.col(c).cast("bigint").alias(c) for c in "csq"], "new"))
    rows = stats.count()
    # Small tables have blocks too, so that several tasks share the work.
    blocks = max(1, math.ceil(rows / block_size), min(8, math.ceil(math.sqrt(rows / 20_000))))
    # Earlier rows of a user come first.
    by_user = stats.repartition(max(1, math.ceil(rows / BATCH_ROWS)), "u").sortWithinPartitions("u", "new")
    blocked = by_user.withColumn("block", F.pmod(F.xxhash64("i"), F.lit(blocks)).cast("int"))
    groups = _ratings_by_group(blocked, blocks)
    item = stats.schema["i"].dataType.simpleString()
    schema = f"item_1 {item}, item_2 {item}, num_pairs bigint, sxy bigint, sxx bigint, syy bigint"
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        received = defaultdict(list)
        for batch in batches:
            for group, packed in zip(batch.column("group").to_pylist(), batch.column("packed").to_pylist()):
                received[group].append(packed)
        while received:
            sides = _unpacked(received.popitem()[1])
            within = len(sides) == 1
            for x, y, n, xy, xx, yy in _co_rated(sides, among_new):
                ordered = x < y
                if within:  # each pair was met from both sides
                    columns = [c[ordered] for c in (x, y, n, xy, xx, yy)]
                else:
                    columns = [np.where(ordered, x, y), np.where(ordered, y, x), n, xy,
                               np.where(ordered, xx, yy), np.where(ordered, yy, xx)]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)

    return groups.repartitionById(blocks * (blocks + 1) // 2, "group").mapInArrow(run, schema)


def _ratings_by_group(by_user: DataFrame, blocks: int) -> DataFrame:
    """For each pair of blocks, the rows of users who have pairs there, packed for many users at a time."""

    def packed(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches)
        ids, block = table.column("u").to_numpy(), table.column("block").to_numpy()
        user = np.append(0, np.cumsum(ids[1:] != ids[:-1]))
        order = np.argsort(block, kind="stable")
        edges = np.searchsorted(block[order], np.arange(blocks + 1))
        columns = [_narrow(table.column(c).to_numpy())[order] for c in VALUES]
        users = [user[order[a:b]] for a, b in pairwise(edges)]
        counts = [_narrow(np.bincount(u, minlength=user[-1] + 1)) for u in users]
        found = []
        for group, (left, right) in enumerate(combinations_with_replacement(range(blocks), 2)):
            paired = counts[left] > 1 if left == right else (counts[left] > 0) & (counts[right] > 0)
            if paired.any():
                found.append((group, _packed([
                    [counts[b][paired], *(c[edges[b]:edges[b + 1]][paired[users[b]]] for c in columns)]
                    for b in sorted({left, right})])))
        return pa.RecordBatch.from_arrays([pa.array([g for g, _ in found], pa.int32()),
                                           pa.array([p for _, p in found], pa.binary())], ["group", "packed"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows, last = [], 0, None
        for batch in batches:
            if not batch.num_rows:
                continue
            if rows >= BATCH_ROWS:  # a user's rows stay together
                same = pc.sum(pc.equal(batch.column("u"), last)).as_py()
                if same < batch.num_rows:
                    yield packed([*held, batch.slice(0, same)])
                    held, rows, batch = [], 0, batch.slice(same)
            held.append(batch)
            rows += batch.num_rows
            last = batch.column("u")[-1]
        if held:
            yield packed(held)

    return by_user.mapInArrow(run, "group int, packed binary")


def _narrow(values: np.ndarray) -> np.ndarray:
    """Whole numbers in the smallest type that holds them all."""
    if values.dtype.kind == "i" and len(values):
        least, most = values.min(), values.max()
        for kind in (np.int8, np.int16, np.int32):
            if np.iinfo(kind).min <= least and most <= np.iinfo(kind).max:
                return values.astype(kind)
    return values


def _packed(sides: list[list[np.ndarray]]) -> bytes:
    """One or two blocks' columns, compressed."""
    lists = [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), pa.array(c)) for side in sides for c in side]
    batch = pa.RecordBatch.from_arrays(lists, [str(k) for k in range(len(lists))])
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _unpacked(parts: list[bytes]) -> list[list[np.ndarray]]:
    """The columns of :func:`_packed`, each joined over all parts."""
    def column(part: bytes, k: int) -> np.ndarray:
        options = pa.ipc.IpcReadOptions(included_fields=[k], use_threads=False)
        return pa.ipc.open_stream(part, options=options).read_next_batch().column(0).flatten().to_numpy(zero_copy_only=False)

    width = len(VALUES) + 1
    columns = len(pa.ipc.open_stream(parts[0]).schema)
    return [[np.concatenate([column(part, k) for part in parts]) for k in range(at, at + width)]
            for at in range(0, columns, width)]


def _co_rated(sides: list[list[np.ndarray]], among_new: bool) -> Iterator[list[np.ndarray]]:
    """For the pairs of a left item ``x`` and a right item ``y``: both, the co-rating count and three sums.

    ``sides`` has the left and the right block, or one block that is both: rows by user, and how many each user has."""
    (l_rows, li, *lv, l_new), (r_rows, ri, *rv, r_new) = sides[0], sides[-1]
    ends = np.cumsum(r_rows, dtype=np.int64)
    begins = ends - r_rows
    middles = begins + np.add.reduceat(~r_new, begins, dtype=np.int64)
    r_items = np.unique(ri)
    r_code = _narrow(np.searchsorted(r_items, ri))
    order = np.argsort(li, kind="stable")
    user = np.repeat(np.arange(len(l_rows), dtype=np.int32), l_rows)[order]
    li, l_new, lv = li[order], l_new[order], [v[order] for v in lv]
    del order
    # A new row meets the user's earlier rows and maybe the new ones, an earlier row only new ones.
    start = np.where(l_new, begins[user], middles[user])
    total = np.append(0, np.cumsum(np.where(l_new & (not among_new), middles[user], ends[user]) - start))
    at, rest = 0, None
    while at < len(li):
        stop = max(at + 1, int(np.searchsorted(total, total[at] + CHUNK_PAIRS, "right")) - 1)
        n = np.diff(total[at:stop + 1])
        a = np.repeat(np.arange(at, stop), n)
        b = np.arange(len(a)) + np.repeat(start[at:stop] - (total[at:stop] - total[at]), n)
        place = np.append(0, np.cumsum(li[at + 1:stop] != li[at:stop - 1]))
        items = li[at:stop][np.append(True, place[1:] != place[:-1])]
        key = place[a - at] * len(r_items) + r_code[b]
        order = np.argsort(key)
        key, a, b = key[order], a[order], b[order]
        (lc, ls, lq), (rc, rs, rq) = ([v[k].astype(np.int64) for v in side] for side, k in ((lv, a), (rv, b)))
        key, sums = _added_up(key, [lc * rc, ls * rs, lq * rc, lc * rq])
        if rest:  # the first item began in the chunk before
            key, sums = np.append(rest[0], key), [np.append(*both) for both in zip(rest[1], sums)]
            order = np.argsort(key, kind="stable")
            key, sums = _added_up(key[order], [s[order] for s in sums])
        done, rest = len(key), None
        if stop < len(li) and li[stop] == li[stop - 1]:
            done = np.searchsorted(key, place[-1] * len(r_items))
            rest = key[done:] - place[-1] * len(r_items), [s[done:] for s in sums]
        at = stop
        if done:
            yield [items[key[:done] // len(r_items)], r_items[key[:done] % len(r_items)], *(s[:done] for s in sums)]


def _added_up(key: np.ndarray, values: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Each key once, with the sums of its values; equal keys lie side by side."""
    if not len(key):
        return key, values
    firsts = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
    return key[firsts], [np.add.reduceat(v, firsts) for v in values]


def cosine_score(sxy: str = "sxy", sxx: str = "sxx", syy: str = "syy") -> Column:
    """Cosine from the three sums, at most 1; 0 when the divisor is 0."""
    divisor = F.sqrt(F.col(sxx).cast("double")) * F.sqrt(F.col(syy).cast("double"))
    return F.when(divisor == 0, F.lit(0.0)).otherwise(
        F.least(F.lit(1.0), F.col(sxy).cast("double") / divisor))


def pair_similarity(ratings: DataFrame, user: str = "user_id", item: str = "movie_id",
                    value: str = "rating", block_size: int = BLOCK_ROWS) -> DataFrame:
    """``(item_1, item_2, score, num_pairs)`` for every co-rated item pair."""
    sums = co_rating_sums(ratings, user, item, value, block_size)
    return sums.select("item_1", "item_2", cosine_score().alias("score"),
                       F.col("num_pairs").cast("bigint").alias("num_pairs"))
