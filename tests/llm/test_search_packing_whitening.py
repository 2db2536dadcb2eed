"""Search, packing and whitening against plain Python versions, with odd rows made up for the test."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from quarry.llm.lexical_search import search
from quarry.llm.packing import pack_documents, plan_sequences, places
from quarry.llm.whitening import whiten
from quarry.llm.word_tokens import WordTokens

TERM = re.compile("[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def searched_plainly(docs, items, top):
    counted = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    n, total = len(counted), sum(sum(c.values()) for _, c in counted)
    df = Counter(w for _, c in counted for w in c)
    out = []
    for item, text in items:
        found = []
        for doc, c in counted:
            m = 75 + 25 * sum(c.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1)))
                        * (10 ** 9 * c[w] // (1000 * c[w] + 12 * m)) for w in terms(text) if w in c)
            if score > 0:
                found.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("block_bytes", [1 << 20, 60])
def test_search_equals_scoring_every_document(spark, block_bytes):
    rng = random.Random(3)
    words = ["Tax", "tax,", "über", "ÜBER", "7", "x-y", "a", "b", "c", "d", "e f"]
    docs = [(i, " ".join(rng.choices(words, k=rng.randint(0, 12)))) for i in range(60)]
    docs += [(60, None), (61, ""), (62, "--- !"), (63, docs[5][1]), (64, docs[5][1]), (65, "tax " * 5000)]
    items = [(1, "tax tax über"), (2, None), (3, "zzz"), (4, "a b c x"), (5, docs[5][1] or "a"), (6, "TAX 7")]
    got = search(spark.createDataFrame([(*d, "kept out") for d in docs], "doc_id long, text string, rank string").repartition(7),
                 spark.createDataFrame(items, "item_id long, text string"), top=4, block_bytes=block_bytes)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect())) == searched_plainly(docs, items, 4)


def test_search_without_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert search(docs, spark.createDataFrame([(1, "a")], "item_id long, text string")).count() == 0


@pytest.mark.parametrize("lengths", [[5], [40] * 30, [64] * 3 + [33] * 50, list(range(1, 65)) * 3, [1] * 200, [48, 48, 17]])
def test_planned_sequences_hold_every_token_once(lengths):
    counts = np.bincount(lengths, minlength=65)
    length = np.repeat(np.arange(65), counts)
    rank = np.concatenate([np.arange(n) for n in counts])
    covered, filled = Counter(), {}
    for found in places(plan_sequences(counts, 64), length, rank):
        for piece, start, size, sequence, offset in zip(*(a.tolist() for a in found)):
            covered.update((piece, start + i) for i in range(size))
            filled.setdefault(sequence, []).append((offset, size))
    assert covered == Counter((p, i) for p, n in enumerate(length.tolist()) for i in range(n))
    padding = 0
    for parts in filled.values():
        end = 0
        for offset, size in sorted(parts):
            assert offset == end
            end += size
        assert end <= 64
        padding += 64 - end if end & (end - 1) else 0
    assert padding <= sum(lengths) / 64 + 1
    assert len(filled) <= sum(lengths) / 64 * 1.05 + 6


def test_packed_pieces_give_the_documents_back(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    texts = [None, "", "One two, TWO!", "<|endoftext|> x", "naïve Ünder 中文   á", "word " * 700, "it's 12\n\n3 " * 90]
    texts += ["same text here"] * 40
    rows = [(i, t, "kept", 7) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, rank string, start int").repartition(5)
    got = pack_documents(docs, path, width=256).toPandas().sort_values(["doc_id", "start"])
    assert set(got["rank"]) == {"kept"}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        own = got[got.doc_id == i]
        assert [t for piece in own.ids for t in piece] == ids
        assert list(own.start) == [0, *np.cumsum(own.length)[:-1]] and set(own.doc_tokens) == {len(ids)}
        assert all(zlib.crc32(np.array(p, "<u4").tobytes()) == c for p, c in zip(own.ids, own.ids_crc32))
    assert pack_documents(docs.limit(0), path).count() == 0


def test_word_tokens_equal_the_library():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokens = WordTokens(file.read())
    assert tokens.by_word
    rng = random.Random(5)
    letters = "aàÀbİıßΣς \n\t\r\x0b\x1c\x85\xa0\xad 'sStTlLdDvVeEmM<|>1²½ªµÿéÉ한中\U0001F600́​.,-_"
    for _ in range(3000):
        text = "".join(rng.choices(letters, k=rng.randint(0, 12)))
        assert tokens.encode(text).tolist() == tokens.library.encode(text, add_special_tokens=False).ids


def test_whitening_equals_the_eigenvectors_of_the_covariance(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(300, 6)) * [4, 2, 1, 1e-1, 3, 0]).tolist()  # the last dimension is constant
    rows = [(i, v) for i, v in enumerate(vectors + vectors[:90] + [vectors[0]] * 50)]
    odd = [(1000, None), (1001, [1.0, None] + [0.0] * 4), (1002, [math.nan] * 6), (1003, [math.inf] * 6), (1004, []), (1005, [1.0])]
    df = spark.createDataFrame([(*r, "kept") for r in rows + odd], "vec_id long, embedding array<double>, x string")
    got, model = whiten(df.repartition(4))
    got = {r["vec_id"]: r for r in got.collect()}
    assert len(got) == len(rows) + len(odd) and all(r["x"] == "kept" for r in got.values())
    assert all(got[i]["whitened"] is None and got[i]["deviation"] is None for i, _ in odd)

    x = np.floor(64 * np.array([v for _, v in rows])).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    values, directions = values[::-1], directions[:, ::-1]
    want = (x - sums / n) @ directions[:, :5] / np.sqrt(values[:5])
    found = np.array([got[i]["whitened"] for i, _ in rows], float)
    assert np.isnan(found[:, 5]).all()
    assert np.allclose(np.abs(found[:, :5]), np.abs(want), atol=1e-6)
    assert [got[i]["deviation"] for i, _ in rows] == ((n * x - sums) ** 2).sum(axis=1).tolist()
    assert np.allclose(model.explained[:5], values[:5] / values.sum()) and model.identity_error < 1e-9
    assert whiten(df.limit(0))[1] is None


def test_whitening_of_one_distinct_vector(spark):
    df = spark.createDataFrame([(1, [0.5, 2.0]), (2, [0.5, 2.0])], "vec_id long, embedding array<double>")
    got, model = whiten(df)
    assert model.n == 1 and [r["deviation"] for r in got.collect()] == [0, 0]
