"""Exact token counts of whole texts under a SentencePiece BPE model.

BPE merges never join two characters that no vocabulary piece holds side by
side, so a text may be cut there and its parts counted alone. ``TokenCounter``
proves from the vocabulary where such cuts are safe and which vocabulary strings
encode alone as one token. Words among those count one without any merging; the
library merges only the others, each once while it is remembered.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.batches import map_batches, texts

MARK = "▁"  # how pieces write a space
REMEMBERED_PARTS = 300_000


class TokenCounter:
    """Counts tokens as the library's ``encode`` gives them with default options."""

    def __init__(self, model: bytes) -> None:
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        self.library = SentencePieceProcessor(model_proto=model)
        spec = sentencepiece_model_pb2.ModelProto()
        spec.ParseFromString(model)
        pieces = [p.piece for p in spec.pieces if p.type in (1, 4)]  # normal, user-defined
        rules = spec.normalizer_spec
        self.cut = (rules.add_dummy_prefix and rules.escape_whitespaces
                    and not rules.remove_extra_whitespaces and not rules.precompiled_charsmap
                    and spec.trainer_spec.model_type == 2
                    and not any(p.type == 4 for p in spec.pieces)
                    and not any("\n" in p or MARK in p.lstrip(MARK) for p in pieces))
        self.opens = np.array([p.piece.startswith(MARK) for p in spec.pieces])
        self.single: dict[str, int] = {}
        if self.cut:
            words = [p[1:] for p in pieces if p != MARK and p.rfind(MARK) == 0]
            self.single = {w: 1 for w, n in zip(words, self.merged(words)) if n == 1}
        self.known = dict(self.single)

    def merged(self, parts: list[str]) -> list[int]:
        """Tokens of each part. The library puts a space before each; that space
        starts the part's first token and no other. Before a line break it is a
        token of its own, which the text does not have."""
        groups = [" ".join(parts[i:i + 32]) for i in range(0, len(parts), 32)]
        ids = [i for some in self.library.encode(groups, num_threads=1) for i in some]
        firsts = np.flatnonzero(self.opens[ids])
        counts = np.diff(firsts, append=len(ids)).tolist()
        return [n - part.startswith("\n") for n, part in zip(counts, parts)]

    def count(self, batch: list[str]) -> list[int]:
        """Texts with leading, trailing or repeated spaces go to the library whole."""
        if len(self.known) > REMEMBERED_PARTS:
            self.known = dict(self.single)
        known = self.known
        split = [text.replace("\n", " \n").split(" ") for text in batch]
        plain = [self.cut and "" not in parts and MARK not in text
                 for text, parts in zip(batch, split)]
        new = list({part for parts, ok in zip(split, plain) if ok
                    for part in parts if part not in known})
        if new:
            known.update(zip(new, self.merged(new)))
        return [sum(map(known.__getitem__, parts)) if ok else len(self.library.encode(text))
                for text, parts, ok in zip(batch, split, plain)]


def count_tokens(docs: DataFrame, model_path: str, text_col: str = "text",
                 limit: int = 4096, drop: tuple[str, ...] = ()) -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` to each row.

    Null and empty texts have 0 bytes and 0 tokens. Repeated rows are counted each.
    The model file is read once here and sent to the tasks; its size is fixed.
    """
    with open(model_path, "rb") as file:
        model = file.read()

    def start():
        counter = TokenCounter(model)

        def apply(batch):
            values = texts(batch, text_col)
            return [len(v.encode()) for v in values], counter.count(values)
        return apply

    counted = map_batches(docs, text_col, "n_bytes long, n_tokens long", start, drop)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents, flagging those above a 4,096-token context."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return count_tokens(docs, os.path.join(folder, "piece_bpe_32k.model"), drop=("text",))
