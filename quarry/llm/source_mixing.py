"""Mixing sources to target weights by weighted sampling without replacement.

Each source gets a word budget. Whole epochs of the source come first; what is
left of the budget is drawn by Efraimidis-Spirakis sampling: a document's key is
an exponential variate divided by its quality weight, and the documents with the
smallest keys are taken until their running size fills the budget. The running
size is summed over key ranges first, then over the parts of the one range where
the budget ends, and over single documents only in the part where it ends, so no
task sorts a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.batches import apart, stored

KEY_RANGES = 4096  # and parts of a range
RATES = [2.0 ** i for i in range(-6, 4)]


def word_count(text: Column) -> Column:
    """Number of runs of characters other than the space and 0x09 to 0x0D; null has 0."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def quality_weight(text: Column) -> Column:
    """Share of letters and spaces in the text, at least 0.1: prose is drawn before junk."""
    rest = F.length(F.regexp_replace(text, r"[\p{L} ]+", ""))
    return F.greatest(F.lit(0.1), F.coalesce(1 - F.try_divide(rest, F.length(text)), F.lit(0.1)))


def key_place(key: Column) -> Column:
    """Where a key lies among the ranges, from 0 to ``KEY_RANGES``.

    Keys are exponential variates whose rate is the quality weight. The mean of the
    distribution functions for ``RATES`` spreads the keys of each weight between the least
    and twice the greatest rate: at most ``2 * len(RATES)`` in ``KEY_RANGES`` fall into one range.
    """
    return sum((1 - F.exp(-key * rate) for rate in RATES), F.lit(0.0)) * (KEY_RANGES / len(RATES))


def budget_end(sums: DataFrame, place: str) -> DataFrame:
    """Of rows with ``_source``, ``rest``, ``_before``, ``place`` and its ``sum``, the one per
    source in which the running sum, from ``_before`` on, passes ``rest``."""
    end = F.col("_before") + F.sum("sum").over(Window.partitionBy("_source").orderBy(place))
    return (sums.withColumn("_end", end)
            .where((F.col("rest") > 0) & (F.col("_end") > F.col("rest"))
                   & (F.col("_end") - F.col("sum") <= F.col("rest")))
            .withColumn("_before", F.col("_end") - F.col("sum")).drop("_end", "sum"))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most: float) -> DataFrame:
    """Budgets of sources with columns ``source`` and ``source_size``.

    Sources in code-point order, null last, take the weights in turn and share the
    total size by them. None gets more than ``most`` times its own size; the excess
    goes to the others by weight. The table has one row per source.
    """
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    sizes = (sizes.withColumn("weight", F.element_at(
                 cycle, ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int")))
             .withColumn("cap", F.col("source_size") * F.lit(float(most))))
    # Sources reach their caps in this order. The level is the budget per unit of weight
    # once all earlier sources are at their caps; the first level a source can take holds.
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / F.sum("weight").over(after))
    return (sizes.withColumn("level", level)
            .withColumn("level", F.first(F.when(
                F.col("level") * F.col("weight") <= F.col("cap"), F.col("level")), True).over(everything))
            .select("source", "source_size",
                    F.least(F.coalesce(F.col("level") * F.col("weight"), F.col("cap")), "cap")
                    .alias("target")))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: float = 3,
                text_col: str = "text", id_col: str = "doc_id", source_col: str = "source",
                quality: Column | None = None, seed: int = 42) -> DataFrame:
    """Add ``size`` (words), ``source_size``, ``target`` and ``copies`` to each row.

    ``copies`` is how often the mix takes the row: the complete epochs of its source,
    plus one if the draw for the rest of the budget takes it. A source's taken words
    differ from its target by at most half of one document; rows equal in id and text
    share one key and are drawn together. Keys depend on the row and the seed alone,
    so reruns agree. Null text has size 0. Existing columns with the added names are
    replaced; a null source is a source of its own.
    """
    weighted, read = docs, {"text": text_col, "id": id_col, "source": source_col}
    if quality is not None:
        read["quality"] = "_" * (1 + max(map(len, docs.columns)))  # longer than any name there
        weighted = docs.withColumn(read["quality"], quality)
    return apart(weighted, read, ("size", "source_size", "target", "copies"),
                 lambda own, _: _mixed(own, weights, most, seed), (read.get("quality", ""),))


def _mixed(docs: DataFrame, weights: tuple[float, ...], most: float, seed: int) -> DataFrame:
    text, source_col = F.col("text"), "source"
    quality = F.col("quality") if "quality" in docs.columns else quality_weight(text)
    uniform = ((F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("id"), text), 11) + 1)
               / F.lit(float(1 << 53)))
    sized = docs.withColumns({"size": word_count(text), "_key": -F.log(uniform) / quality}).withColumn(
        "_range", key_place(F.col("_key"))).withColumns({
            "_range": F.floor("_range").cast("int"),
            "_part": F.floor((F.col("_range") - F.floor("_range")) * KEY_RANGES).cast("int")})
    keys = stored(sized.select(F.col(source_col).alias("source"), "size", "_key", "_range", "_part"), "mix-keys")

    ranges = keys.groupBy("source", "_range").agg(F.sum("size").alias("range_size"))
    targets = source_targets(ranges.groupBy("source").agg(F.sum("range_size").alias("source_size")),
                             weights, most)
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    targets = (targets.withColumn("epochs", epochs)
               .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size")))

    # The range of each source in which the rest of its budget ends, and the part of that range.
    t = targets.withColumnRenamed("source", "_source")
    last = budget_end(ranges.join(t, F.col("source").eqNullSafe(F.col("_source"))).select(
        "_source", "rest", F.lit(0).alias("_before"), "_range", F.col("range_size").alias("sum")), "_range")
    last = last.withColumnRenamed("_range", "_last")
    within = keys.join(last, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_range") == F.col("_last")))
    parts = within.groupBy("_source", "_last", "rest", "_before", "_part").agg(F.sum("size").alias("sum"))
    last = stored(budget_end(parts, "_part").withColumnRenamed("_part", "_last_part"), "mix-ends")
    # Within it, the last document that brings the sum nearer to the budget.
    before = F.col("_before") + F.sum("size").over(
        Window.partitionBy("source").orderBy("_key").rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    cuts = (keys.join(last, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_range") == F.col("_last"))
                      & (F.col("_part") == F.col("_last_part")))
            .withColumn("_fits", before + F.col("size") / 2 <= F.col("rest"))
            .groupBy("_source", "_last", "_last_part").agg(F.max(F.when(F.col("_fits"), F.col("_key"))).alias("_cut"))
            .withColumnRenamed("_source", "_cut_source"))
    plan = (t.join(cuts, F.col("_source").eqNullSafe(F.col("_cut_source")), "left")
            .select("_source", F.col("source_size").alias("_source_size"), F.col("target").alias("_target"),
                    "epochs", "_last", "_last_part", "_cut"))
    plan = stored(plan, "mix-plan")

    drawn = (F.col("_range") < F.col("_last")) | (
        (F.col("_range") == F.col("_last")) & ((F.col("_part") < F.col("_last_part")) | (
            (F.col("_part") == F.col("_last_part")) & (F.col("_key") <= F.col("_cut")))))
    return (sized.join(plan, sized[source_col].eqNullSafe(plan["_source"]), "left")
            .withColumns({"source_size": F.col("_source_size"), "target": F.col("_target"),
                          "copies": F.col("epochs") + F.coalesce(drawn, F.lit(False)).cast("long")})
            .drop("_key", "_range", "_part", "_source", "_source_size", "_target", "epochs", "_last", "_last_part",
                  "_cut"))


def document_mix(spark, data_dir: str) -> DataFrame:
    """What the mix takes of every document: its words times its copies."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "source")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target",
                                    (F.col("size") * F.col("copies")).alias("taken"))
