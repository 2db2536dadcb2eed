"""Chat transcripts as token sequences with a loss mask.

Roles and texts are encoded apart from the template, whose control tokens are
reserved ids that no encoded text can produce. Control strings inside a role or
text are escaped as well, so the decoded transcript can be read back exactly. The
loss mask covers the assistant's texts and nothing else.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.batches import map_batches, texts

START, END = "<|im_start|>", "<|im_end|>"
# Splits text before byte-pair merging, as the rank files of this vocabulary expect.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_CONTROL = re.compile(r"<\|(\\*im_(?:start|end)\|>)")
# Merging looks ahead from every white space of a run, which a very long run doesn't survive.
_LONG_SPACE = re.compile(r"\s{1000}")
_ESCAPED = re.compile(r"<\|\\(\\*im_(?:start|end)\|>)")


def escape(text: str) -> str:
    """Put one more backslash into every control string, plain or escaped."""
    return _CONTROL.sub(r"<|\\\1", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<|\1", text)


def escape_role(role: str) -> str:
    """As ``escape``, and without line breaks, since one ends the role."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


class ChatCodec:
    """Turns to token ids and back. The two control ids follow the vocabulary's own."""

    def __init__(self, ranks: bytes) -> None:
        import tiktoken

        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.start = max(table.values()) + 1
        self.end = self.start + 1
        self.encoding = tiktoken.Encoding("chat", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
        self.line = self.encoding.encode_ordinary("\n")

    def text_ids(self, text: str) -> list[int]:
        """Token ids of a text, which is cut within very long white space."""
        cuts = [0, *(found.end() for found in _LONG_SPACE.finditer(text)), len(text)]
        return [i for a, b in zip(cuts, cuts[1:]) for i in self.encoding.encode_ordinary(text[a:b])]

    def encode(self, role: str, text: str) -> tuple[list[int], np.ndarray]:
        """Token ids of one turn and its loss mask."""
        head = [self.start, *self.text_ids(escape_role(role)), *self.line]
        body = self.text_ids(escape(text))
        ids = [*head, *body, self.end, *self.line]
        edges = np.zeros(len(ids) + 1, np.int8)
        if role == "assistant":
            edges[len(head)] += 1
            edges[len(head) + len(body)] -= 1
        return ids, np.cumsum(edges[:-1], dtype=np.int8)

    def decode(self, ids: np.ndarray) -> str:
        """The transcript as text, control tokens as their strings."""
        out, at = [], 0
        for stop in np.flatnonzero(ids >= self.start).tolist():
            out += [self.encoding.decode(ids[at:stop].tolist()), START if ids[stop] == self.start else END]
            at = stop + 1
        return "".join([*out, self.encoding.decode(ids[at:].tolist())])


def read_ranks(tokenizer_dir: str | None = None) -> bytes:
    """The byte-level vocabulary from the tokenizer folder (default: ``TOKENIZER_DIR``)."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def format_conversations(turns: DataFrame, ranks: bytes, conv_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per turn: ``conv_id``, ``segment`` (its place from 0), ``token_start`` (tokens
    of the conversation before it), ``token_ids`` and ``loss_mask``.

    A conversation's sequence is its segments in order. Turns go by ``turn_col``, ties by
    role and text, nulls first; repeated rows are turns of their own; null roles and texts
    are empty; rows with a null conversation id form one conversation. Every row stays
    small however long its conversation is, and partitions hold conversations whole
    and in order.
    """
    def start():
        codec = ChatCodec(ranks)

        def apply(batch):
            made = [codec.encode(*turn) for turn in zip(texts(batch, role_col), texts(batch, text_col))]
            return [[ids for ids, _ in made], [mask for _, mask in made]]
        return apply

    encoded = map_batches(turns.select(conv_col, turn_col, role_col, text_col), text_col,
                          "token_ids array<int>, loss_mask array<tinyint>", start)
    order = Window.partitionBy(conv_col).orderBy(turn_col, role_col, text_col)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    return encoded.select(
        F.col(conv_col).alias("conv_id"), (F.row_number().over(order) - 1).cast("long").alias("segment"),
        F.coalesce(F.sum(F.size("token_ids")).over(before), F.lit(0)).alias("token_start"),
        "token_ids", "loss_mask")


def conversation_digests(formatted: DataFrame, ranks: bytes) -> DataFrame:
    """Decode the rows of ``format_conversations`` and digest what each conversation says.

    ``turns_sha256`` covers role, line break, text and line break of every turn;
    ``loss_sha256`` and ``loss_chars`` all text under the loss mask; ``formatted_chars``
    counts the template too. Segments are read one after the other, so a conversation
    is never held whole.
    """
    def run(batches):
        codec = ChatCodec(ranks)
        key, held = None, None

        def row():
            n, chars, turn_hash, loss_chars, loss_hash = held
            return pa.RecordBatch.from_pylist([{
                "conv_id": key, "n_turns": n, "turns_sha256": turn_hash.hexdigest(), "loss_chars": loss_chars,
                "loss_sha256": loss_hash.hexdigest(), "formatted_chars": chars}], schema)

        for part in batches:
            schema = pa.schema([("conv_id", part.schema.field("conv_id").type), ("n_turns", pa.int64()),
                                ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                                ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
            done = []
            for conv, segment, ids, mask in zip(*(part.column(c) for c in (
                    "conv_id", "segment", "token_ids", "loss_mask"))):
                if segment.as_py() == 0:
                    if held:
                        done.append(row())
                    key, held = conv.as_py(), [0, 0, hashlib.sha256(), 0, hashlib.sha256()]
                ids, mask = ids.values.to_numpy(), mask.values.to_numpy()
                whole = codec.decode(ids)
                role, _, text = whole[len(START):-len(END) - 1].partition("\n")
                loss = unescape(codec.decode(ids[mask > 0]))
                held[0] += 1
                held[1] += len(whole)
                held[2].update(f"{unescape_role(role)}\n{unescape(text)}\n".encode())
                held[3] += len(loss)
                held[4].update(loss.encode())
            yield from done
        if held:
            yield row()

    key = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.select("conv_id", "segment", "token_ids", "loss_mask").mapInArrow(
        run, f"conv_id {key}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
             "formatted_chars long")
