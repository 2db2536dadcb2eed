"""Removal of benchmark passages from training documents.

The word windows of a test set are broadcast as a hash set and every document is
scanned for them. Words are compared themselves, so a hit is a verified hit. A
large test set is cut into blocks of bounded size, and the documents are scanned
against one block after the other.
"""

from __future__ import annotations


import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.batches import map_batches, stored, utf8

WINDOW_WORDS = 13
BLOCK_BYTES = 64 << 20

# Words are runs of digits, letters and all non-ASCII characters, A-Z lower-cased.
_FOLD = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(256)).lower()


def normalised_words(text: bytes) -> list[bytes]:
    return text.translate(_FOLD).split()


def benchmark_windows(benchmark: DataFrame, width: int, text_col: str, id_col: str) -> DataFrame:
    """The distinct ``(window, item)`` pairs of the test items; an item of fewer than
    ``width`` words is one window, an item without words has none."""
    def start():
        def apply(batch):
            out = []
            for text in utf8(batch, text_col):
                words = normalised_words(text)
                count = max(len(words) - width, 0) + 1 if words else 0
                out.append([b" ".join(words[i:i + width]).decode() for i in range(count)])
            return [out]
        return apply

    items = benchmark.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("item"), text_col)
    return (map_batches(items, text_col, "windows array<string>", start, drop=(text_col,))
            .select("item", F.explode("windows").alias("window")).distinct())


class WindowScanner:
    """Finds the windows of one block in a document."""

    def __init__(self, windows: dict[bytes, list[str]]) -> None:
        self.windows = windows
        split = [w.split(b" ") for w in windows]
        self.vocabulary = frozenset(word for words in split for word in words)
        self.widths = sorted({len(words) for words in split})

    def scan(self, words: list[bytes], hit: np.ndarray, items: set[str]) -> None:
        """Mark the words of ``hit`` that occurring windows cover; add their items."""
        known = np.fromiter(map(self.vocabulary.__contains__, words), bool, len(words))
        runs = np.concatenate([[0], np.cumsum(known)])
        for width in self.widths:
            for i in np.flatnonzero(runs[width:] - runs[:-width] == width).tolist():
                found = self.windows.get(b" ".join(words[i:i + width]))
                if found:
                    hit[i:i + width] = True
                    items.update(found)


def find_contamination(docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text",
                       width: int = WINDOW_WORDS, words_per_hit: int = 20,
                       drop: tuple[str, ...] = (), block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``items`` (sorted ids as strings) and ``contaminated``.

    A document is contaminated if test windows cover at least one in ``words_per_hit`` of
    its words. Null and empty texts have no words and are clean; so is everything
    against an empty test set. A null item id counts as the empty string. Repeated
    rows are judged each; existing columns with the added names are replaced.
    """
    spark = docs.sparkSession
    windows = stored(benchmark_windows(benchmark, width, item_text_col, item_col), "benchmark-windows")
    total = windows.agg(F.coalesce(F.sum(F.octet_length("window")), F.lit(0))).first()[0]
    n_blocks = total // block_bytes + 1
    block_of = F.pmod(F.xxhash64("window"), F.lit(n_blocks))

    scanned = docs.withColumns({"_hit": F.lit(None).cast("binary"),
                                "items": F.lit(None).cast("array<string>")})
    for block in range(n_blocks):
        held: dict[bytes, list[str]] = {}
        for window, item in windows.where(block_of == block).select("window", "item").toLocalIterator():
            held.setdefault(window.encode(), []).append(item)
        sent = spark.sparkContext.broadcast(held)

        def start(sent=sent):
            scanner = WindowScanner(sent.value)

            def apply(batch):
                counts, hits, hit_counts, found = [], [], [], []
                for text, old, old_items in zip(utf8(batch, text_col), batch.column("_hit").to_pylist(),
                                                batch.column("items").to_pylist()):
                    words = normalised_words(text)
                    hit = (np.unpackbits(np.frombuffer(old, np.uint8), count=len(words)).astype(bool)
                           if old is not None else np.zeros(len(words), bool))
                    items = set(old_items or ())
                    scanner.scan(words, hit, items)
                    counts.append(len(words))
                    hits.append(np.packbits(hit).tobytes())
                    hit_counts.append(int(hit.sum()))
                    found.append(sorted(items))
                return [counts, hit_counts, found, hits]
            return apply

        last = block == n_blocks - 1
        scanned = map_batches(scanned, text_col, "n_words long, n_hit long, items array<string>, _hit binary",
                              start, drop if last else ())
        if not last:  # frees this block's broadcast before the next one
            scanned = stored(scanned, "decontamination-block")
            sent.destroy()
    contaminated = (F.col("n_hit") > 0) & (F.col("n_hit") * words_per_hit >= F.col("n_words"))
    return scanned.drop("_hit").withColumn("contaminated", contaminated)


def document_contamination(spark, data_dir: str) -> DataFrame:
    """Benchmark hits of all documents, with a digest of the test items they repeat."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return find_contamination(docs, benchmark, drop=("text",)).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
