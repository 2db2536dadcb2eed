"""Language identification with interpolated Kneser-Ney character models.

Spark counts the three-character sequences of each language over all training
text; three code points fit into 63 bits, so every letter of every alphabet counts
as itself. From these counts come the models: for every known sequence one row of log
probabilities, a column per language, in arrays sorted by packed sequence. If these
rows would take more memory than allowed, only the frequent ones are held there. The
counts stay in shared storage and are read in blocks of sequences with the same middle
letter, which hold all that the probabilities of such sequences need besides the model
of single letters; texts get the rows of their other sequences by joins. A text gets the language whose model gives it the lowest cross-entropy
per character, and is rejected if even that is far above what such a model gives
text of its language that it was not built from.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.batches import SLICE_BYTES, map_batches, slices, stored, texts

ORDER = 3
BITS = 21  # of a code point
LETTERS = 140_000  # about as many as Unicode has; a letter never seen gets this share
MODEL_BYTES = 128 << 20  # of the models, in the memory of the driver and each Python worker
BLOCK_ROWS = 1 << 20
DISCOUNT = 0.75
HELD_SEQUENCES = 1 << 20


@cache
def letter_codes() -> np.ndarray:
    """The code of each code point: 0 unless it is a letter, else that of its lower case. Built
    once per Python worker."""
    codes = np.zeros(0x110000, np.int32)
    for point in range(0x110000):
        char = chr(point)
        if char.isalpha():
            codes[point] = ord(char.lower()[0])
    return codes


def sequences(batch: list[str], codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The packed ``ORDER``-letter sequence that ends at each character of each text, runs
    of other characters being one space, and each text's first index and the total."""
    space = " " * (ORDER - 1)
    joined = (space + space.join(batch) + space).encode("utf-32-le", "surrogatepass")
    code = codes[np.frombuffer(joined, np.uint32)]
    lengths = np.fromiter(map(len, batch), np.int64, len(batch))
    firsts = np.concatenate([[0], np.cumsum(lengths + ORDER - 1)]) + ORDER - 1
    keep = code > 0
    keep[1:] |= code[:-1] > 0  # the first space after a letter
    kept = np.concatenate([[0], np.cumsum(keep)])
    code = np.concatenate([np.zeros(ORDER - 1, np.int64), code[keep].astype(np.int64)])
    packed = code[ORDER - 1:].copy()
    for back in range(1, ORDER):
        packed += code[ORDER - 1 - back:len(code) - back] << (BITS * back)
    # The space in front of a text belongs to the text before it.
    bounds = np.minimum(kept[firsts], len(packed))
    for known in range(1, ORDER):  # a text's first letters have only spaces before them
        at = bounds[:-1] + known - 1
        packed[at[at < bounds[1:]]] &= (1 << BITS * known) - 1
    return packed, bounds


def count_sequences(labelled: DataFrame, text_col: str, lang_col: str) -> DataFrame:
    """``lang``, ``sequence`` and its count ``n`` over all rows with a language; ``held`` counts it
    in a fifth of the texts, drawn by their content."""
    def run(batches):
        codes = letter_codes()
        held: dict[tuple[str, bool], list] = {}

        def merged(parts):
            keys = np.concatenate([k for k, _ in parts])
            order = np.argsort(keys, kind="stable")
            keys, counts = keys[order], np.concatenate([n for _, n in parts])[order]
            at = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            return keys[at], np.add.reduceat(counts, at)

        def rows(group, parts):
            keys, counts = merged(parts)
            return pa.RecordBatch.from_arrays(
                [pa.array([group[0]] * len(keys), pa.string()), pa.array(keys), pa.array(counts),
                 pa.array(counts * group[1])], ["lang", "sequence", "n", "held"])

        for part in slices(batches, text_col):
            values = texts(part, text_col)
            groups = list(zip(part.column(lang_col).to_pylist(), part.column("_drawn").to_pylist()))
            for group in set(groups):
                packed, _ = sequences([v for v, own in zip(values, groups) if own == group], codes)
                if len(packed):
                    held.setdefault(group, []).append(np.unique(packed, return_counts=True))
            for group in [k for k, v in held.items() if sum(len(x) for x, _ in v) > HELD_SEQUENCES]:
                yield rows(group, held.pop(group))
        for group, parts in held.items():
            yield rows(group, parts)

    drawn = (F.pmod(F.xxhash64(text_col), F.lit(5)) == 0).alias("_drawn")
    rows = labelled.where(F.col(lang_col).isNotNull()).select(text_col, lang_col, drawn)
    return (rows.mapInArrow(run, "lang string, sequence long, n long, held long")
            .groupBy("lang", "sequence").agg(F.sum("n").alias("n"), F.sum("held").alias("held")))


@dataclass
class LanguageModels:
    """Per order, sorted sequences with log probabilities and sorted contexts with the
    log weights that pass on to the next lower order; one column per language.

    Models of too many sequences have only the first order like this. ``frequent`` then
    has the sequences held in memory, after a first row that stands for all others, and
    ``counts`` the stored counts of all sequences."""

    languages: list[str]
    known: list[tuple[np.ndarray, np.ndarray]]
    contexts: list[tuple[np.ndarray, np.ndarray]]
    floor: float
    mean: np.ndarray
    spread: np.ndarray
    frequent: tuple[np.ndarray, np.ndarray] | None = None
    counts: DataFrame | None = None

    def log_probabilities(self, packed: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Interpolated log probability of each sequence's last letter in each language."""
        if order == 0:
            return np.full((len(packed), len(self.languages)), self.floor, np.float32)
        keys, values = self.known[order - 1]
        if not len(keys):
            return self.log_probabilities(packed & ((1 << BITS * (order - 1)) - 1), order - 1)
        at = np.minimum(np.searchsorted(keys, packed), len(keys) - 1)
        out = values[at]
        missing = np.flatnonzero(keys[at] != packed)
        if len(missing):
            rest = packed[missing]
            lower = self.log_probabilities(rest & ((1 << BITS * (order - 1)) - 1), order - 1)
            keys, values = self.contexts[order - 1]
            at = np.minimum(np.searchsorted(keys, rest >> BITS), len(keys) - 1)
            lower += np.where((keys[at] == rest >> BITS)[:, None], values[at], 0)
            out[missing] = lower
        return out

    def frequent_rows(self, packed: np.ndarray) -> np.ndarray:
        """Each sequence's row in ``frequent``, 0 if it has none."""
        keys = self.frequent[0]
        at = np.minimum(np.searchsorted(keys, packed), len(keys) - 1)
        return np.where(keys[at] == packed, at, 0)

    def cross_entropy(self, packed: np.ndarray, bounds: np.ndarray,
                      others: pa.Array | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Mean negative log probability of each text per language, and its characters.
        ``others`` has what ``other_sequences`` found for the texts."""
        n = np.diff(bounds)
        sums = np.zeros((len(n), len(self.languages)))
        full = np.flatnonzero(n)
        if len(full) and self.frequent is None:
            sums[full] = np.add.reduceat(self.log_probabilities(packed), bounds[:-1][full], axis=0,
                                         dtype=np.float64)
        elif len(full):
            rows = self.frequent_rows(packed)
            sums[full] = np.add.reduceat(self.frequent[1][rows], bounds[:-1][full], axis=0, dtype=np.float64)
            there = np.flatnonzero(others.is_valid())
            found = others.drop_null().flatten().to_numpy().reshape(len(there), -1)
            # Equal texts share one entry, which is summed over all of them.
            absent = np.concatenate([[0], np.cumsum(rows == 0)])
            own = (absent[bounds[1:]] - absent[bounds[:-1]])[there]
            sums[there] += found[:, :-1] * (own / found[:, -1])[:, None]
        return -sums / np.maximum(n, 1)[:, None], n


def by_language(counts: pa.Table, languages: list[str], column: str = "n") -> list[tuple[np.ndarray, np.ndarray]]:
    """Each language's sorted sequences with a count in ``column``, and these counts."""
    lang = pc.index_in(counts.column("lang"), pa.array(languages, pa.string())).to_numpy()
    keys, n = (counts.column(c).to_numpy() for c in ("sequence", column))
    out = []
    for i in range(len(languages)):
        own = np.flatnonzero((lang == i) & (n > 0))
        own = own[np.argsort(keys[own])]
        out.append((keys[own], n[own].astype(np.float64)))
    return out


def extended(base: LanguageModels, tables: list[tuple[np.ndarray, np.ndarray]],
             order: int = ORDER) -> LanguageModels:
    """The models with all orders up to ``order``, from each language's sorted sequences of
    that length and their counts."""
    levels = [tables]  # highest order first; lower orders count distinct letters in front
    for below in range(order - 1, len(base.known), -1):
        levels.append([tuple(np.unique(keys & ((1 << BITS * below) - 1), return_counts=True))
                       for keys, _ in levels[-1]])
    models = replace(base, known=[*base.known], contexts=[*base.contexts])
    for order, level in enumerate(reversed(levels), len(base.known) + 1):
        known = np.unique(np.concatenate([keys for keys, _ in level]))
        contexts = np.unique(known >> BITS)
        weights = np.ones((len(contexts), len(models.languages)))
        seen = np.zeros((len(known), len(models.languages)))
        for column, (keys, n) in enumerate(level):
            own, at, kinds = np.unique(keys >> BITS, return_inverse=True, return_counts=True)
            totals = np.bincount(at, weights=n)
            weights[np.searchsorted(contexts, own), column] = DISCOUNT * kinds / totals
            seen[np.searchsorted(known, keys), column] = (n - DISCOUNT) / totals[at]
        lower = np.exp(models.log_probabilities(known & ((1 << BITS * (order - 1)) - 1), order - 1))
        whole = seen + weights[np.searchsorted(contexts, known >> BITS)] * lower
        models.known.append((known, np.log(whole).astype(np.float32)))
        models.contexts.append((contexts, np.log(weights).astype(np.float32)))
    return models


def own_sums(models: LanguageModels, tables: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Per language the characters that ``tables`` count and the sums of their negative log
    probabilities in its model and of the squares."""
    own = [-models.log_probabilities(keys)[:, i].astype(np.float64) for i, (keys, _) in enumerate(tables)]
    return np.array([(n.sum(), n @ x, n @ x ** 2) for x, (_, n) in zip(own, tables)])


def with_limits(models: LanguageModels, sums: np.ndarray) -> LanguageModels:
    """The models with mean and spread from ``own_sums``."""
    mean = sums[:, 1] / sums[:, 0]
    return replace(models, mean=mean, spread=np.sqrt(np.maximum(sums[:, 2] / sums[:, 0] - mean ** 2, 0)))


def in_blocks(rows: DataFrame, blocks: int, column: str = "sequence"):
    """Rows grouped by the middle letter of their sequence, in ``blocks`` groups."""
    middle = F.shiftright(column, BITS).bitwiseAND((1 << BITS) - 1)
    return rows.withColumn("block", F.pmod(F.hash(middle), F.lit(blocks))).groupBy("block")


def block_count(rows: int, languages: int) -> int:
    return 1 + rows * max(languages // 8, 1) // BLOCK_ROWS


def sequence_rows(wanted: DataFrame, counts: DataFrame, lower: LanguageModels, blocks: int) -> DataFrame:
    """``sequence`` and ``logs``, its log probability in each language, for distinct sequences."""
    sent = counts.sparkSession.sparkContext.broadcast(lower)

    def score(known: pa.Table, asked: pa.Table) -> pa.Table:
        keys, logs = asked.column("asked").to_numpy(), np.zeros(0, np.float32)
        if len(keys):
            tables = by_language(known, sent.value.languages)
            logs = extended(sent.value, tables).log_probabilities(keys).ravel()
        ends = np.arange(len(keys) + 1, dtype=np.int32) * len(sent.value.languages)
        return pa.table({"sequence": keys, "logs": pa.ListArray.from_arrays(ends, logs)})

    wanted = wanted.select(F.col("sequence").alias("asked"))
    return in_blocks(counts, blocks).cogroup(in_blocks(wanted, blocks, "asked")).applyInArrow(
        score, "sequence long, logs array<float>")


def train_models(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                 max_bytes: int = MODEL_BYTES) -> LanguageModels:
    """Count all labelled text and build the models from all its sequences.

    ``max_bytes`` says how much memory their rows may take, however many languages there are; it
    changes where probabilities are looked up, not what they are. Without labelled text there are no
    languages, and every text is ``und``.
    """
    counts = stored(count_sequences(labelled, text_col, lang_col), "language-counts")
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"), F.sum("held").alias("held"),
                                        F.count("*").alias("kinds")).persist()
    sizes = totals.collect()
    languages, size = sorted(r.lang for r in sizes), sum(r.kinds for r in sizes)
    empty = LanguageModels(languages, [], [], -np.log(LETTERS), np.zeros(0), np.zeros(0))
    if not languages:
        return empty
    # The limits come from models of the rest, asked for the held texts. A language whose texts are
    # all on one side has too few to hold any, and is judged by all of them.
    few = F.col("lang").isin([r.lang for r in sizes if r.held in (0, r.total)])
    counts = counts.withColumn("held", F.when(few, F.col("n")).otherwise(F.col("held"))).withColumn(
        "rest", F.when(few, F.col("n")).otherwise(F.col("n") - F.col("held")))
    max_sequences = max_bytes // (8 + 4 * len(languages))
    if 3 * size <= max_sequences:  # with their contexts and all shorter sequences
        table = counts.toArrow()
        all_text, rest, held = (by_language(table, languages, c) for c in ("n", "rest", "held"))
        return with_limits(extended(empty, all_text), own_sums(extended(empty, rest), held))

    def last(letters):
        return F.col("sequence").bitwiseAND((1 << BITS * letters) - 1).alias("sequence")

    def single_letters(column):
        pairs = counts.where(F.col(column) > 0).select("lang", last(2)).distinct()
        letters = pairs.groupBy("lang", last(1)).agg(F.count("*").alias("n"))
        return extended(empty, by_language(letters.toArrow(), languages), 1)

    lower = single_letters("n")
    blocks = block_count(size, len(languages))
    sent = counts.sparkSession.sparkContext.broadcast(single_letters("rest"))

    def measure(known: pa.Table) -> pa.Table:
        sums = own_sums(extended(sent.value, by_language(known, languages, "rest")),
                        by_language(known, languages, "held"))
        return pa.table({"language": np.arange(len(languages)), **dict(zip(("n", "x", "xx"), sums.T))})

    sums = (in_blocks(counts, blocks).applyInArrow(measure, "language long, n double, x double, xx double")
            .groupBy("language").agg(F.sum("n"), F.sum("x"), F.sum("xx")).orderBy("language").collect())
    # A language's sequences that make up at least one part in ``max_sequences / languages`` of its text.
    often = (counts.join(F.broadcast(totals), "lang")
             .where(F.col("n") * (max_sequences / len(languages)) >= F.col("total")).select("sequence").distinct())
    table = sequence_rows(often, counts, lower, blocks).toArrow()
    keys = table.column("sequence").to_numpy()
    logs = table.column("logs").combine_chunks().flatten().to_numpy().reshape(len(keys), len(languages))
    order = np.argsort(keys)
    frequent = (np.concatenate([[-1], keys[order]]),
                np.concatenate([np.zeros((1, len(languages)), np.float32), logs[order]]))
    return replace(with_limits(lower, np.array(sums)[:, 1:]), frequent=frequent, counts=counts)


def other_sequences(docs: DataFrame, models: LanguageModels, text_col: str) -> DataFrame:
    """Add ``_others`` to each row: per language the summed log probabilities of the text's
    sequences that memory doesn't hold, and last their number, over all equal texts."""
    sent = docs.sparkSession.sparkContext.broadcast(replace(models, counts=None))

    def run(batches):
        codes = letter_codes()
        for part in slices(batches, text_col):
            packed, bounds = sequences(texts(part, text_col), codes)
            absent = np.flatnonzero(sent.value.frequent_rows(packed) == 0)
            text, packed = np.searchsorted(bounds, absent, "right") - 1, packed[absent]
            order = np.lexsort((packed, text))
            text, packed = text[order], packed[order]
            new = np.flatnonzero((np.diff(text, prepend=-1) != 0) | (np.diff(packed, prepend=-1) != 0))
            yield pa.RecordBatch.from_arrays(
                [part.column("_text").take(pa.array(text[new])), pa.array(packed[new]),
                 pa.array(np.diff(new, append=len(text)))], ["_of", "sequence", "n"])

    docs = docs.withColumn("_text", F.xxhash64(text_col))
    found = stored(docs.select("_text", text_col).mapInArrow(run, "_of long, sequence long, n long"),
                   "language-sequences")
    blocks = block_count(found.count() + models.counts.count(), len(models.languages))
    lower = replace(models, frequent=None, counts=None)
    rows = sequence_rows(found.select("sequence").distinct(), models.counts, lower, blocks)
    sums = [F.sum(F.col("n") * F.col("logs")[i].cast("double")) for i in range(len(models.languages))]
    others = found.join(rows, "sequence").groupBy("_of").agg(
        F.array(*sums, F.sum("n").cast("double")).alias("_others"))
    return docs.join(others, F.col("_text") == F.col("_of"), "left")


def identify_language(docs: DataFrame, models: LanguageModels, text_col: str = "text",
                      tolerance: float = 1.5, deviations: float = 6.0,
                      drop: tuple[str, ...] = ()) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``accepted`` to each row.

    ``score`` is the softmax of the languages' cross-entropies over up to 100
    characters. A text is accepted if its cross-entropy is at most ``tolerance`` above
    the mean of the language's held texts plus ``deviations`` standard errors for
    its length. Null texts and those without a letter are ``und``, score 0, not
    accepted. Existing columns with the added names are replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(replace(models, counts=None))
    split = models.counts is not None
    if split:
        docs, drop = other_sequences(docs, models, text_col), (*drop, "_text", "_of", "_others")

    def start():
        codes, own = letter_codes(), sent.value
        names = np.array([*own.languages, "und"], object)

        def apply(batch):
            if not own.languages:
                size = batch.num_rows
                return [["und"] * size, np.zeros(size), np.zeros(size, bool)]
            entropy, n = own.cross_entropy(*sequences(texts(batch, text_col), codes),
                                           batch.column("_others") if split else None)
            best = entropy.argmin(axis=1)
            least = entropy[np.arange(len(best)), best]
            score = 1 / np.exp((least[:, None] - entropy) * np.minimum(n, 100)[:, None]).sum(axis=1)
            limit = own.mean[best] + tolerance + deviations * own.spread[best] / np.sqrt(np.maximum(n, 1))
            return [names[np.where(n > 0, best, -1)], np.where(n > 0, score, 0.0), (n > 0) & (least <= limit)]
        return apply

    return map_batches(docs, text_col, "lang_pred string, score double, accepted boolean", start, drop,
                       slice_bytes=max(SLICE_BYTES // max(len(models.languages) // 8, 1), 1 << 16))


def document_languages(spark, data_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of them is held out of training."""
    docs = (spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
            .withColumn("held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))))
    models = train_models(docs.where(~F.col("held_out")))
    return identify_language(docs.drop("lang"), models, drop=("text",)).select(
        "doc_id", "held_out", "lang_pred", "score", "accepted")
