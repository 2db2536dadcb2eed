"""The whole corpus pipeline on documents made up for the test."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline

VOWELS = {"en": "the of and to in is that it was for with as his on be at by had not are but from".split(),
          "de": "der die und das ist nicht ein ich sie es mit sich auf den dem für eine auch als nach".split()}


def prose(rng, lang, words):
    return " ".join(rng.choice(VOWELS[lang]) for _ in range(words))


def test_every_stage_takes_effect_and_keeps_columns(spark, tmp_path):
    rng = random.Random(4)
    docs = [(i, prose(rng, lang, 120), lang, f"s{i % 2}") for i, lang in enumerate(["en", "de"] * 40)]
    passage = prose(rng, "en", 40)
    docs += [(100, docs[0][1], "en", "s0"), (101, "漢字" * 60 + " Ωμέγα", None, "s1"), (102, None, None, None), (103, "", "en", "s0"),
             (104, passage + " " + prose(rng, "en", 60), "en", "s1"),
             (105, prose(rng, "en", 80) + " mail ann.lee@example.org or +49 30 1234567 now", "en", "s0")]
    extra = ["epoch", "size", "spans", "target", "copies", "items", "score", "_hit", "redacted_text", "row"]
    table = spark.createDataFrame(docs, "doc_id long, text string, lang string, source string").select(
        "*", F.length("text").cast("long").alias("n_chars"), *[F.lit(name).alias(name) for name in extra])
    table.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("q", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    seen, kept = table, {}
    for name, stage in corpus_pipeline.STAGES:
        seen = stage(spark, seen, str(tmp_path)).persist()
        kept[name] = {r.doc_id for r in seen.select("doc_id").collect()}
        assert seen.columns[:len(table.columns)] == table.columns
    everything = {d[0] for d in docs}
    assert everything - kept["language ID"] == {101, 102, 103}
    assert kept["language ID"] - kept["near-duplicates"] == {100}
    assert kept["near-duplicates"] - kept["benchmark decontamination"] == {104}
    assert kept["personal data"] == kept["benchmark decontamination"]

    mixed = corpus_pipeline.run(spark, str(tmp_path))
    assert mixed.columns == [*table.columns, "epoch_"]
    rows = mixed.collect()
    assert {r.doc_id for r in rows} <= kept["personal data"] and len(rows) > 50
    assert all(r[name] == name for r in rows for name in extra)
    assert all(r.n_chars == len(r.text) and "example.org" not in r.text and "1234567" not in r.text for r in rows)
    assert len({(r.doc_id, r.epoch_) for r in rows}) == len(rows)
