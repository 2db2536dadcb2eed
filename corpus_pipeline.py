"""A training corpus from raw documents: known languages, no near-duplicates, no benchmark
passages, no personal data, and sources in the wanted proportions.

Each stage takes and returns documents and is written before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.batches import set_aside, stored
from quarry.llm.decontamination import find_contamination
from quarry.llm.language_id import identify_language, train_models
from quarry.llm.personal_data import find_personal_data, learn_field
from quarry.llm.simhash import one_per_group
from quarry.llm.source_mixing import mix_sources


def beside_text(docs: DataFrame, *more: str) -> tuple[DataFrame, list[Column]]:
    """The text and ``more`` columns with all others set aside, so that none of their names clashes
    with what a stage adds, and the columns that restore ``docs``."""
    read = {name: name for name in ("text", *more)}
    row, kept = set_aside(docs, (), read)
    return docs.select(row, *read), kept


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text fits one of the languages that the labelled documents are in."""
    models = train_models(docs)
    own, kept = beside_text(docs)
    return identify_language(own, models).where("accepted").select(*kept)


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return one_per_group(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that benchmark passages don't make up a twentieth of."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    own, kept = beside_text(docs)
    return find_contamination(own, benchmark).where("not contaminated").select(*kept)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and ``n_chars`` counted anew."""
    own, kept = beside_text(docs)
    found = find_personal_data(own, learn_field(docs), drop=("text",)).withColumnRenamed("redacted_text", "text")
    return found.select(*kept).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as often as the mix takes them; ``epoch`` numbers the copies from 1. Where the
    documents have such a column, underscores follow its name."""
    own, kept = beside_text(docs, "doc_id", "source")
    epoch = "epoch"
    while epoch in map(str.lower, docs.columns):
        epoch += "_"
    return mix_sources(own).where("copies > 0").select(
        *kept, F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias(epoch))


STAGES = [
    ("language ID", known_language),
    ("near-duplicates", distinct_texts),
    ("benchmark decontamination", without_benchmark),
    ("personal data", without_personal_data),
    ("source mix", mixed_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
