"""Removal of passages that repeat anywhere in the corpus, by recompression.

Rounds of recompression name runs and pairs of words, then pairs of these names,
by hashes of what they stand for. Equal passages thus get equal names inside,
whatever surrounds them; only a margin at each end depends on the surroundings.
Every window of words picks one phrase of such names from its inner part. Two
equal windows pick the same phrase, so windows whose phrase occurs once are
unique. Neighbouring windows with the same phrase are one stretch. Stretches that
occur again as a whole are settled; only where a phrase stands in different
stretches, as at the ends of a repeated passage, single windows are compared, by
128-bit hashes of all their words.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from quarry.llm.batches import apart, map_batches, slices, utf8
from quarry.llm.word_hashes import SequenceHasher, mix, word_hashes

WINDOW_WORDS = 35
# ``n`` is how often the stretch is known to occur, 2 standing for more.
STRETCH = "phrase long, words long, doc long, start int, windows int, n int"
WINDOW = "a long, b long, doc long, start int, n int"


@dataclass(frozen=True)
class Plan:
    """How far recompression can go for a window length.

    A name of the last round spans at most ``longest`` words. What stands around a
    passage can change the names of at most ``margin`` words at each of its ends: the
    first round's runs and pairs reach two words each, each later round as far as all
    before it.
    """

    window: int
    rounds: int
    margin: int
    longest: int

    @classmethod
    def of(cls, window: int) -> Plan:
        plan = cls(window, 0, 0, 1)
        while 4 * (reach := 2 << (plan.rounds + 1)) - 1 <= window:
            plan = cls(window, plan.rounds + 1, reach, reach)
        return plan


def name_starts(words: np.ndarray, text_of: np.ndarray, rounds: int) -> np.ndarray:
    """Where the names of the last round start."""
    names, starts = words, np.arange(len(words))

    def join(joined: np.ndarray, salt: int) -> None:
        nonlocal names, starts
        at = np.flatnonzero(joined)
        names = names.copy()
        names[at] = mix(names[at] * np.uint64(3) + mix(names[at + 1] + np.uint64(salt)))
        keep = np.ones(len(names), bool)
        keep[at + 1] = False
        names, starts = names[keep], starts[keep]

    for level in range(rounds):
        if level == 0:
            # Runs of two. In longer runs the place of a pair would depend on the run's start.
            same = (names[1:] == names[:-1]) & (text_of[1:] == text_of[:-1])
            around = np.concatenate([[False], same, [False]])
            join(same & ~around[:-2] & ~around[2:], 1)
        texts = text_of[starts]
        first = mix(names + np.uint64(level + 7)) & np.uint64(1) == 1  # can only begin a pair
        join(first[:-1] & ~first[1:] & (texts[1:] == texts[:-1]), level + 2)
    return starts


def sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """The first index of the least value in each range of ``width`` values."""
    at, span = np.arange(len(values)), 1
    while span < width:
        step = min(span, width - span)
        here, later = at[:-step], at[step:]
        at = np.where(values[later] < values[here], later, here)
        span += step
    return at


def stretches(words: np.ndarray, firsts: np.ndarray, plan: Plan, hasher: SequenceHasher,
              ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each stretch's phrase hash, first window and number of windows."""
    counts = np.diff(firsts)
    n = np.maximum(counts - plan.window + 1, 0)
    if not n.any():
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    text_of = np.repeat(np.arange(len(counts)), counts)
    starts = name_starts(words, text_of, plan.rounds)
    bound = np.zeros(len(words) + 1, np.int64)
    bound[starts] = starts
    bound[firsts] = firsts
    bound = np.maximum.accumulate(bound)
    ends = bound[np.minimum(starts + plan.longest, firsts[1:][text_of[starts]])]
    phrases = np.full(len(words), np.iinfo(np.uint64).max, np.uint64)
    phrases[starts] = hasher.ranges(words, starts, ends)

    windows = np.arange(n.sum()) + np.repeat(firsts[:-1] - np.cumsum(n) + n, n)
    inner = plan.window - 2 * plan.margin - plan.longest + 1
    picked = sliding_argmin(phrases, inner)[windows + plan.margin]
    texts = text_of[windows]
    new = np.flatnonzero(np.concatenate(
        [[True], (picked[1:] != picked[:-1]) | (texts[1:] != texts[:-1])]))
    return phrases[picked[new]], windows[new], np.diff(new, append=len(windows))


def settled_here(a: np.ndarray, b: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, ...]:
    """An order of the rows, and their keys and counts in it. Of a key that a batch holds
    more than once, one row goes on as a known repeat; the others need no further company
    and get keys of their own, so a very common key is not gathered in one task."""
    order = np.lexsort((b, a))
    a, b, n = a[order], b[order], n[order]
    again = np.zeros(len(a), bool)
    again[1:] = (a[1:] == a[:-1]) & (b[1:] == b[:-1])
    n[again] = 2
    n[np.flatnonzero(again) - 1] = 2
    own = mix(a[again] + mix(np.flatnonzero(again).astype(np.uint64) + b[again]))
    a[again], b[again] = own, mix(own)
    return order, a.view(np.int64), b.view(np.int64), n


def map_rows(docs: DataFrame, text_col: str, schema: str, start: Callable) -> DataFrame:
    fields = StructType.fromDDL(schema).fields
    names, types = [f.name for f in fields], [to_arrow_type(f.dataType) for f in fields]

    def run(batches):
        apply = start()
        for part in slices(batches, text_col):
            yield pa.RecordBatch.from_arrays([pa.array(values).cast(kind) for values, kind in zip(apply(part), types)],
                                             names)
    return docs.mapInArrow(run, schema)


def places(found: DataFrame) -> DataFrame:
    """Per document its stretches that occur again (``again``) and those that stand for all
    equal ones where their phrase has other stretches too (``compare``)."""
    by_phrase = Window.partitionBy("phrase").orderBy("words", "doc", "start")
    by_words = Window.partitionBy("phrase", "words").orderBy("doc", "start")
    every = (Window.unboundedPreceding, Window.unboundedFollowing)
    return (found.withColumn("of_phrase", F.sum("n").over(by_phrase.rowsBetween(*every)))
            .where("of_phrase > 1")
            .withColumn("equal", F.sum("n").over(by_words.rowsBetween(*every)))
            .withColumn("place", F.row_number().over(by_words))
            .select("doc", F.struct("start", "windows", (F.col("equal") > 1).alias("again"), (
                (F.col("of_phrase") > F.col("equal")) & (F.col("place") == 1)).alias("compare")).alias("stretch"))
            .where("stretch.again or stretch.compare")
            .groupBy("doc").agg(F.collect_list("stretch").alias("stretches")))


def expand(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as counted."""
    return np.arange(counts.sum()) + np.repeat(starts - np.cumsum(counts) + counts, counts)


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS, text_col: str = "text",
                             id_col: str = "doc_id", drop: tuple[str, ...] = ()) -> DataFrame:
    """Add ``n_words``, ``n_removed`` and ``kept_text`` to each row.

    A word goes if a window of ``window`` consecutive words covers it whose sequence also
    starts anywhere else, in this text or another; all windows are judged on the input.
    Words are runs of characters other than the space and 0x09 to 0x0D; kept ones are
    joined by one space. Null, empty and shorter texts lose nothing. Repeated rows repeat
    each other. Existing columns with the added names are replaced.
    """
    return apart(docs, {"text": text_col, "id": id_col}, ("n_words", "n_removed", "kept_text"),
                 lambda own, unused: _removed(own, window, unused), drop)


def _removed(docs: DataFrame, window: int, drop: tuple[str, ...]) -> DataFrame:
    plan, text_col = Plan.of(window), "text"
    docs = docs.withColumn("_doc", F.xxhash64("id", text_col))

    def find_stretches():
        hasher = SequenceHasher()

        def apply(batch):
            words, firsts = word_hashes(utf8(batch, text_col), hasher)
            phrases, starts, counts = stretches(words, firsts, plan, hasher)
            spans = hasher.ranges(words, starts, starts + counts + window - 1)
            order, a, b, n = settled_here(phrases, spans, np.ones(len(starts), np.int64))
            starts, counts = starts[order], counts[order]
            text = np.searchsorted(firsts, starts, "right") - 1
            return a, b, batch.column("_doc").to_numpy()[text], starts - firsts[text], counts, n
        return apply

    def find_windows():
        hasher = SequenceHasher()

        def apply(batch):
            words, firsts = word_hashes(utf8(batch, text_col), hasher)
            lists = batch.column("stretches")
            own = lists.flatten()
            text = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
            start, count = own.field("start").to_numpy(), own.field("windows").to_numpy().astype(np.int64)
            again, compare = (own.field(c).to_numpy(zero_copy_only=False) for c in ("again", "compare"))
            count = np.where(compare, count, 0)
            starts = expand(firsts[text] + start, count)
            order, a, b, n = settled_here(hasher.ranges(words, starts, starts + window),
                                          hasher.ranges(mix(words), starts, starts + window),
                                          np.repeat(1 + again, count))
            text = np.repeat(text, count)[order]
            return a, b, batch.column("_doc").to_numpy()[text], starts[order] - firsts[text], n
        return apply

    def remove():
        def apply(batch):
            n_words, n_removed, kept = [], [], []
            for text, whole, single in zip(utf8(batch, text_col), batch.column("stretches"), batch.column("starts")):
                words = text.split()
                edges = np.zeros(len(words) + 1, np.int64)
                if whole.is_valid:
                    again = whole.values.filter(whole.values.field("again"))
                    start = again.field("start").to_numpy()
                    np.add.at(edges, start, 1)
                    np.subtract.at(edges, start + again.field("windows").to_numpy() + window - 1, 1)
                if single.is_valid:
                    np.add.at(edges, single.values.to_numpy(), 1)
                    np.subtract.at(edges, single.values.to_numpy() + window, 1)
                stay = np.cumsum(edges[:-1]) == 0
                n_words.append(len(words))
                n_removed.append(len(words) - int(stay.sum()))
                kept.append(b" ".join(words if stay.all() else [words[i] for i in np.flatnonzero(stay)]).decode())
            return [n_words, n_removed, kept]
        return apply

    found = places(map_rows(docs.select("_doc", text_col), text_col, STRETCH, find_stretches))
    # Both joins need the texts by ``_doc``; with the same columns they share one shuffle.
    suspects = docs.join(found, F.col("_doc") == F.col("doc")).where(F.exists("stretches", lambda s: s["compare"]))
    single = (map_rows(suspects, text_col, WINDOW, find_windows)
              .withColumn("total", F.sum("n").over(Window.partitionBy("a", "b"))).where("total > 1")
              .groupBy(F.col("doc").alias("_single")).agg(F.collect_list("start").alias("starts")))
    marked = (docs.join(found, F.col("_doc") == F.col("doc"), "left")
              .join(single, F.col("_doc") == F.col("_single"), "left"))
    return map_batches(marked, text_col, "n_words long, n_removed long, kept_text string", remove,
                       (*drop, "_doc", "doc", "stretches", "_single", "starts"))


def document_repeats(spark, data_dir: str) -> DataFrame:
    """What is left of every document without the passages it shares with others."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_passages(docs, drop=("text",)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
