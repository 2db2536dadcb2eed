"""Operators on tables whose other columns are named like columns that the operators make or use."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import chat_format, repeated_passages, simhash, source_mixing, url_rules
from quarry.llm.word_hashes import SequenceHasher, word_hashes

TAKEN = ["epochs", "_key", "_range", "doc", "starts", "stretches", "_doc", "_winner", "_host", "_row", "key", "row", "id",
         "_text", "c0", "part", "rest", "a", "b", "quality"]


def crowded(spark, rows, schema):
    """The rows with one more column for each taken name, which holds that name."""
    return spark.createDataFrame(rows, schema).select("*", *[F.lit(name).alias(name) for name in TAKEN])


@pytest.mark.parametrize("operator, added", [
    (source_mixing.mix_sources, ["size", "source_size", "target", "copies"]),
    (repeated_passages.remove_repeated_passages, ["n_words", "n_removed", "kept_text"]),
    (lambda d: url_rules.judge_urls(d, d.sparkSession.createDataFrame([("x.org", "/", "block")], url_rules.RULE_FIELDS), "text"),
     ["host", "path", "rule", "verdict"]),
    (simhash.one_per_group, []),
], ids=["mix", "passages", "urls", "near-duplicates"])
def test_other_columns_stay(spark, operator, added):
    rows = [(1, "http://x.org/ one two", "s"), (2, "three four five " * 20, "s"), (3, None, None)]
    out = operator(crowded(spark, rows, "doc_id long, text string, source string"))
    assert out.columns == ["doc_id", "text", "source", *TAKEN, *added]
    got = out.collect()
    assert sorted(tuple(r)[:3] for r in got) == rows
    assert all(r[name] == name for r in got for name in TAKEN)


def test_quality_may_use_any_column(spark):
    docs = crowded(spark, [(i, "w " * 10, "s" if i < 20 else "t") for i in range(40)], "doc_id long, text string, source string")
    good = F.when(F.col("doc_id") % 2 == 0, 1000.0).otherwise(0.001)
    taken = source_mixing.mix_sources(docs, weights=(1, 3), quality=good).where("source = 's' and copies > 0")
    assert "quality" in taken.columns and sorted(r.doc_id for r in taken.collect()) == list(range(0, 20, 2))


def test_very_long_white_space_reads_back():
    codec = chat_format.ChatCodec(chat_format.read_ranks(os.environ["TOKENIZER_DIR"]))
    for text in (" " * 2_000_000, "a" + "\n" * 300_000 + " b", "x " * 5, "\t" * 1000, " " * 1001 + "y"):
        ids, mask = codec.encode("assistant", text)
        assert codec.decode(np.array(ids)[mask > 0]) == text
    plain = "a  b\n\n c " + " " * 900 + "d"
    assert codec.text_ids(plain) == codec.encoding.encode_ordinary(plain)


def test_patterned_long_words_have_their_own_hashes():
    a, b = "a", "b"
    for _ in range(10):  # each word is the other with both letters exchanged
        a, b = a + b, b + a
    hashes, _ = word_hashes([a.encode(), b.encode(), a.encode()], SequenceHasher())
    assert hashes[0] == hashes[2] != hashes[1]
