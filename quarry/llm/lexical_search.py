"""Ranked search of a whole corpus for the texts of a bounded set of items.

The search runs in reverse: the items are indexed by term and the index is broadcast, then every
document's term counts stream through it. Each task keeps a heap of the best documents for each
item, and the heaps are merged. Items are indexed in blocks of bounded size, so a large item set
takes more scans and not more memory.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quarry.llm.batches import map_batches, stored, utf8
from quarry.llm.decontamination import normalised_words

BLOCK_BYTES = 8 << 20
SCORES_AT_ONCE = 1 << 21
MERGED_AT_ONCE = 256


def term_counts(docs: DataFrame, text_col: str, terms: dict[bytes, int]) -> DataFrame:
    """``doc``, ``n`` (all terms of the text) and ``terms`` and ``counts`` of those in ``terms``."""
    def start():
        def apply(batch):
            sizes, found, counts = [], [], []
            for text in utf8(batch, text_col):
                words = normalised_words(text)
                known = {terms[w]: n for w, n in Counter(words).items() if w in terms}
                sizes.append(len(words))
                found.append(list(known))
                counts.append(list(known.values()))
            return sizes, found, counts
        return apply

    return map_batches(docs, text_col, "n long, terms array<int>, counts array<int>", start, drop=(text_col,))


class ItemIndex:
    """Which items hold each term, and how often, by term number."""

    def __init__(self, texts: list[str]) -> None:
        self.terms: dict[bytes, int] = {}
        postings: list[list[tuple[int, int]]] = []
        for item, text in enumerate(texts):
            for word, n in Counter(normalised_words(text.encode())).items():
                number = self.terms.setdefault(word, len(postings))
                if number == len(postings):
                    postings.append([])
                postings[number].append((item, n))
        self.n_items = len(texts)
        self.sizes = np.array([len(p) for p in postings], np.int64)
        self.firsts = np.cumsum(self.sizes) - self.sizes
        flat = np.array([pair for p in postings for pair in p], np.int64).reshape(-1, 2)
        self.items, self.repeats = flat[:, 0], flat[:, 1]


def relevance(weights: np.ndarray, counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """What each term of a document adds to an item's score, in whole numbers."""
    return weights * (1_000_000_000 * counts // (1000 * counts + 12 * lengths))


def scores(index: ItemIndex, weights: np.ndarray, lengths: np.ndarray, doc: np.ndarray, terms: np.ndarray,
           counts: np.ndarray, n_docs: int) -> np.ndarray:
    """The score of each document for each item, from the documents' terms: ``doc`` numbers the
    document of each entry in ``terms`` and ``counts``."""
    value = relevance(weights[terms], counts, lengths[doc])
    sizes = index.sizes[terms]
    at = np.arange(sizes.sum()) + np.repeat(index.firsts[terms] - (np.cumsum(sizes) - sizes), sizes)
    out = np.zeros(n_docs * index.n_items, np.int64)
    np.add.at(out, np.repeat(doc, sizes) * index.n_items + index.items[at], np.repeat(value, sizes) * index.repeats[at])
    return out.reshape(n_docs, index.n_items)


def best_per_task(counted: DataFrame, index: ItemIndex, weights: np.ndarray, n_docs: int, n_terms: int,
                  top: int) -> DataFrame:
    """``item`` (its number in the index), ``doc`` and ``score`` of each task's best documents."""
    spark = counted.sparkSession
    sent = spark.sparkContext.broadcast((index, weights))
    schema = StructType([*StructType.fromDDL("item int, score long").fields, counted.schema["doc"]])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, weights = sent.value
        heaps: list[list[tuple[int, int]]] = [[] for _ in range(index.n_items)]
        least = np.zeros(index.n_items, np.int64)
        step = max(SCORES_AT_ONCE // max(index.n_items, 1), 1)
        for batch in (b.slice(at, step) for b in batches for at in range(0, b.num_rows, step)):
            ids = batch.column("doc").to_pylist()
            # The length against the mean, which is 100; whole numbers of any size.
            lengths = np.array([75 + 25 * n * n_docs // n_terms for n in batch.column("n").to_pylist()], np.int64)
            lists = batch.column("terms")
            found = scores(index, weights, lengths, np.repeat(np.arange(len(ids)), np.diff(lists.offsets.to_numpy())),
                           lists.flatten().to_numpy(), batch.column("counts").flatten().to_numpy().astype(np.int64),
                           len(ids))
            for doc, item in np.argwhere(found >= np.maximum(least, 1)).tolist():
                heap, entry = heaps[item], (int(found[doc, item]), -ids[doc])
                if len(heap) < top:
                    heapq.heappush(heap, entry)
                else:
                    heapq.heappushpop(heap, entry)
                    least[item] = heap[0][0]
        rows = [(item, score, -doc) for item, heap in enumerate(heaps) for score, doc in heap]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(arrow)], schema=arrow)

    return counted.select("doc", "n", "terms", "counts").mapInArrow(run, schema)


def merged(best: DataFrame, top: int) -> DataFrame:
    """The best documents of each item with their ``rank``. Heaps are merged in groups first, so
    that no task reads those of every other task."""
    def ranked(df: DataFrame, *group: str) -> DataFrame:
        order = Window.partitionBy(*group).orderBy(F.desc("score"), F.asc("doc"))
        return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)

    grouped = best.withColumn("part", F.spark_partition_id() % MERGED_AT_ONCE)
    return ranked(ranked(grouped, "item", "part").drop("rank", "part"), "item")


def search(docs: DataFrame, items: DataFrame, top: int = 20, doc_col: str = "doc_id", text_col: str = "text",
           item_col: str = "item_id", item_text_col: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Each item's ``top`` best documents: the item's id column, ``rank`` from 1, the document's id
    column and ``score``, highest first and equal scores by ascending document id.

    Ids of documents are whole numbers; documents without one are counted but not found. Null and empty
    texts have no terms, so they find nothing and are never found. Every row of either table counts as
    one of its own, repeated ones too: a repeated item repeats its result. Other columns are not read.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(doc_col).alias("doc"), F.col(text_col).alias("body"))
    items = stored(items.select(F.col(item_col).alias("id"), F.coalesce(item_text_col, F.lit("")).alias("body"))
                   .withColumn("row", F.monotonically_increasing_id()), "search-items")
    size = items.agg(F.coalesce(F.sum(F.octet_length("body")), F.lit(0))).first()[0]
    n_blocks = size // block_bytes + 1
    results = None
    for block in range(n_blocks):
        held = items.where(F.pmod(F.xxhash64("row"), F.lit(n_blocks)) == block)
        rows = held.orderBy("row").collect()
        index = ItemIndex([r["body"] for r in rows])
        counted = stored(term_counts(docs, "body", index.terms), "term-counts")
        n_docs, n_terms = counted.where("n > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
        weights = np.zeros(len(index.terms), np.int64)
        for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1)))
        best = merged(best_per_task(counted.where("doc is not null and size(terms) > 0"), index, weights,
                                    n_docs, n_terms, top), top)
        numbers = spark.createDataFrame([(i, r["row"]) for i, r in enumerate(rows)], "item int, row long")
        found = best.join(numbers, "item").join(held, "row").select(
            F.col("id").alias(item_col), "rank", F.col("doc").alias(doc_col), "score")
        found = stored(found, "search-results")
        results = found if results is None else results.unionByName(found)
    return results


def benchmark_neighbours(spark, data_dir: str) -> DataFrame:
    """The 20 documents that share most with each benchmark item, to review how close they come."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return search(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
