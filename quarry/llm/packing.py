"""Packing of tokenised documents into training sequences of a fixed width with little padding.

Documents are cut into pieces of at most one sequence. Only the number of pieces of each length
matters for the plan, at most one number per token of width, so the plan is made from a small
histogram however many documents there are: lengths are placed from the longest to the shortest,
each into the emptiest sequences begun so far. Sequences filled alike are one entry with a count.
Pieces then find their places by their rank among the pieces of their length.

Where the lengths leave sequences short of full, their pieces are cut at a power of two and
planned again; powers of two fill sequences completely.
"""

from __future__ import annotations

import bisect
import heapq
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quarry.llm.batches import set_aside, slices, stored, texts
from quarry.llm.word_tokens import WordTokens

WIDTH = 2048
END_ID = 1
ADDED = ("start long, length long, doc_tokens long, ids array<int>, ids_crc32 long, "
         "sequence_id long, offset long")


def shortest_pack_first(counts: np.ndarray, width: int, first: int) -> tuple[list, list, int]:
    """Place ``counts[length]`` pieces of each length into sequences numbered from ``first``.

    Returns the placements ``(length, rank, copies, sequence, sequences, offset)``: from ``rank``
    on, each of ``sequences`` sequences from ``sequence`` on takes ``copies`` pieces at ``offset``;
    the sequences with room left as ``(filled, sequence, sequences)``; and the next free number.
    """
    open_packs: list[tuple[int, int, int]] = []
    placements = []
    for length in np.flatnonzero(counts)[::-1].tolist():
        left, rank = int(counts[length]), 0
        while left:
            if not open_packs or width - open_packs[0][0] < length:
                new = -(-left // (width // length))
                heapq.heappush(open_packs, (0, first, new))
                first += new
            filled, sequence, sequences = heapq.heappop(open_packs)
            # As many as lift these sequences to the level of the next emptiest ones.
            level = open_packs[0][0] if open_packs else width
            copies = min((width - filled) // length, max(1, -(-(level - filled) // length)), left)
            taken = min(sequences, left // copies)
            placements.append((length, rank, copies, sequence, taken, filled))
            rank += taken * copies
            left -= taken * copies
            if filled + copies * length < width:
                heapq.heappush(open_packs, (filled + copies * length, sequence, taken))
            if taken < sequences:
                heapq.heappush(open_packs, (filled, sequence + taken, sequences - taken))
    return placements, [pack for pack in open_packs if pack[0]], first


def plan_sequences(counts: np.ndarray, width: int = WIDTH, slack: int | None = None) -> list[np.ndarray]:
    """Rounds of rows ``(length, rank, copies, sequence, offset, whole, rest)``, by length and rank.

    A row holds from its rank to the next row's. Its pieces are placed if ``copies`` is not 0; else
    they are cut into the largest power of two and the rest, and ``whole`` and ``rest`` are the
    ranks of the first ones among their new lengths in the next round. Sequences may stay short of
    full by ``slack`` tokens (default: a 64th of the width), or if they hold a power of two.
    """
    if width & (width - 1):
        raise ValueError("the width must be a power of two")
    slack = width // 64 if slack is None else slack
    rounds, number = [], 0
    while counts.any():
        lengths = np.flatnonzero(counts)
        placements, packs, number = shortest_pack_first(counts, width, number)
        short = sorted((sequence, sequence + n, filled) for filled, sequence, n in packs
                       if width - filled > slack and filled & (filled - 1))
        counts, rows = np.zeros(width + 1, np.int64), []
        for length, rank, copies, first, last, offset, filled in divided(placements, short):
            if not filled:
                rows.append((length, rank, copies, first, offset, 0, 0))
            elif (lengths & (lengths - 1)).any():
                whole, n = 1 << (length.bit_length() - 1), (last - first) * copies
                rows.append((length, rank, 0, 0, 0, counts[whole], counts[length - whole]))
                counts[whole] += n
                counts[length - whole] += n * (length > whole)
            else:
                # Powers of two leave one sequence short at most. It is divided at the powers of
                # two that it holds, largest first, which no piece crosses.
                ends = np.cumsum([1 << bit for bit in range(filled.bit_length())[::-1] if filled >> bit & 1])
                for copy in range(copies):
                    at = offset + copy * length
                    part = int(np.searchsorted(ends, at, "right"))
                    rows.append((length, rank + copy, 1, number + part, at - (ends[part - 1] if part else 0), 0, 0))
        rounds.append(np.array(sorted(rows), np.int64))
    return rounds


def divided(placements: list, short: list) -> Iterator[tuple[int, ...]]:
    """The placements, each divided where its sequences enter or leave one of the sorted ranges
    ``(first, end, filled)``: ``(length, rank, copies, first, end, offset, filled)``, where
    ``filled`` is 0 outside of these ranges."""
    starts = [first for first, _, _ in short]
    for length, rank, copies, first, n, offset in placements:
        at, end = first, first + n
        i = max(bisect.bisect_right(starts, at) - 1, 0)
        while at < end:
            while i < len(short) and short[i][1] <= at:
                i += 1
            inside = i < len(short) and short[i][0] <= at
            stop = min(end, short[i][inside]) if i < len(short) else end
            yield length, rank + (at - first) * copies, copies, at, stop, offset, short[i][2] if inside else 0
            at = stop


def places(rounds: list[np.ndarray], length: np.ndarray, rank: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Where pieces lie, as arrays ``(piece, start, length, sequence, offset)``; ``start`` counts
    from the piece's own start. Pieces that the plan cuts occur several times."""
    piece, start = np.arange(len(length)), np.zeros(len(length), np.int64)
    for plan in rounds:
        lengths, ranks, copies, sequence, offset, whole, rest = plan.T
        # Ranks stay below 2 ** 44, so length and rank sort as one number.
        row = np.searchsorted((lengths << 44) + ranks, (length << 44) + rank, "right") - 1
        past = rank - ranks[row]
        done = copies[row] > 0
        r, p = row[done], past[done]
        yield (piece[done], start[done], length[done], sequence[r] + p // copies[r],
               offset[r] + p % copies[r] * length[done])
        piece, start, length, row, past = (a[~done] for a in (piece, start, length, row, past))
        largest = 1 << np.floor(np.log2(np.maximum(length, 1))).astype(np.int64)
        more = length > largest
        rank = np.concatenate([whole[row] + past, (rest[row] + past)[more]])
        piece = np.concatenate([piece, piece[more]])
        start = np.concatenate([start, (start + largest)[more]])
        length = np.concatenate([largest, (length - largest)[more]])


def tokenised_pieces(docs: DataFrame, spec: str, end_id: int, width: int) -> DataFrame:
    """One row for every ``width`` ids of a document, numbered among the task's pieces of its length."""
    rows = docs.withColumn("part", F.spark_partition_id())
    schema = StructType([rows.schema["row"], *StructType.fromDDL(
        "part int, start long, length long, doc_tokens long, local long, ids array<int>").fields])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = WordTokens(spec)
        seen = np.zeros(width + 1, np.int64)
        for batch in slices(batches, "body"):
            encoded = [tokens.encode(text) for text in texts(batch, "body")]
            totals = np.array([len(ids) + 1 for ids in encoded])
            pieces = -(-totals // width)
            doc = np.repeat(np.arange(len(totals)), pieces)
            start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * width
            length = np.minimum(totals[doc] - start, width)
            order = np.argsort(length, kind="stable")
            kinds, firsts, counts = np.unique(length[order], return_index=True, return_counts=True)
            local = np.empty(len(doc), np.int64)
            local[order] = np.arange(len(doc)) + np.repeat(seen[kinds] - firsts, counts)
            seen[kinds] += counts
            end = np.array([end_id], np.int32)
            ids = pa.ListArray.from_arrays(np.append(0, np.cumsum(length)).astype(np.int32),
                                           np.concatenate([a for one in encoded for a in (one, end)]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row").take(pa.array(doc)), batch.column("part").take(pa.array(doc)),
                 *map(pa.array, (start, length, totals[doc], local)), ids], schema=arrow)

    return rows.mapInArrow(run, schema)


def pack_documents(docs: DataFrame, tokenizer_path: str, text_col: str = "text", width: int = WIDTH,
                   end_id: int = END_ID, drop: tuple[str, ...] = ()) -> DataFrame:
    """One row per piece of a document: its columns and ``start`` (ids of the document before the
    piece), ``length``, ``doc_tokens``, ``ids`` and their ``ids_crc32`` (as little-endian 32-bit
    numbers), ``sequence_id`` and ``offset`` there. Every document ends with ``end_id``.

    Null and empty texts are that one id. Repeated rows are packed each; an empty table gives no
    pieces. Existing columns named like the added ones are replaced; columns in ``drop``, which
    may name ``ids``, are left out. Sequence numbers are unique but have gaps.

    The driver holds the number of pieces of each length and the plan made from them, which grow
    with ``width`` and not with the documents.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        spec = file.read()
    added = [f for f in StructType.fromDDL(ADDED).fields if f.name not in drop]
    gone = {name.lower() for name in (*drop, *(f.name for f in StructType.fromDDL(ADDED)))}
    row, kept = set_aside(docs, gone)
    pieces = stored(tokenised_pieces(docs.select(row, F.col(text_col).alias("body")), spec, end_id, width),
                    "pieces")

    counts = stored(pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n")), "piece-counts")
    histogram = np.zeros(width + 1, np.int64)
    for length, n in counts.groupBy("length").agg(F.sum("n")).collect():
        histogram[length] = n
    rounds = plan_sequences(histogram, width)
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(offsets, ["part", "length"]).select(
        "row", "start", "length", "doc_tokens", "ids", (F.col("local") + F.col("before")).alias("rank"))
    schema = StructType([ranked.schema["row"], *added])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = {name: batch.column(name).to_numpy() for name in ("start", "length", "doc_tokens", "rank")}
            lists = batch.column("ids")
            ids, bounds = lists.values.to_numpy(), lists.offsets.to_numpy()
            for piece, start, length, sequence, offset in places(rounds, column["length"], column["rank"]):
                begin = bounds[piece] + start
                parts = [ids[a:b] for a, b in zip(begin.tolist(), (begin + length).tolist())]
                made = {"start": column["start"][piece] + start, "length": length,
                        "doc_tokens": column["doc_tokens"][piece], "ids": parts,
                        "ids_crc32": [zlib.crc32(p.astype("<u4").tobytes()) for p in parts],
                        "sequence_id": sequence, "offset": offset}
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row").take(pa.array(piece)),
                     *(pa.array(made[f.name], arrow.field(f.name).type) for f in added)], schema=arrow)

    packed = ranked.mapInArrow(run, schema)
    return packed.select(*kept, *(f.name for f in added))


def packed_documents(spark, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every piece of every document lies in sequences of 2,048 tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return pack_documents(docs, os.path.join(folder, "word_bpe_49k.json"), drop=("text", "ids"))
