"""Personal data in texts: exact patterns, extended by a skip-chain conditional random field.

Patterns find well-formed emails, IP addresses, card numbers and phone numbers.
The random field labels all tokens that hold a digit or an at sign; other tokens
can't be part of such data. Neighbours share potentials. All tokens of a text with
the same address, or the same digit of the same number, hang on one hub, so that a
number written once in full form marks its shorter or mistyped repeats anywhere in
the text, also if it is written in groups. What the patterns find is certain. Loopy
belief propagation runs over whole documents until the messages settle. Its
potentials are learned from what the patterns find.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.batches import map_batches, texts

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind: string, start: int, end: int>>"
FEATURES = 4096
SAMPLE_DOCUMENTS = 2000
SAMPLE_CHARS = 20_000
NUMBER_DIGITS = 7  # that two numbers must share to be linked
CERTAIN = 50.0
SETTLED = 1e-4
FREE_ROUNDS = 100  # messages that still swing then are damped more and more, so they come to rest

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A match never starts inside a run of digits: the run's first digit would match as well.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_SIGN = re.compile(r"[0-9@]")
_TOKEN_END = re.compile(r"\s|\Z")


def luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2] + [d * 2 - 9 * (d > 4) for d in values[1::2]]) % 10 == 0


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Well-formed data by kind, then start: per kind the leftmost matches that don't overlap."""
    spans = []
    at, free = text.find("@"), 0
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            spans.append(("email", start, free))
        at = text.find("@", free)
    if _DIGIT.search(text):
        spans += [("ip", *m.span()) for m in _IP.finditer(text)
                  if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
        for kind, pattern, least, most in (("card", _CARD, 16, 19), ("phone", _PHONE, 8, 15)):
            for m in pattern.finditer(text):
                digits = "".join(_DIGIT.findall(m[0]))
                if least <= len(digits) <= most and (kind == "phone" or luhn(digits)):
                    spans.append((kind, *m.span()))
    return spans


@dataclass
class Graph:
    """Tokens of one or more texts with their features and links. ``chain`` links neighbours,
    ``skip`` tokens and hubs; ``texts`` has the number of tokens and of hubs of each text."""

    spans: list[tuple[int, int]] = field(default_factory=list)
    features: list[list[int]] = field(default_factory=list)
    chain: list[tuple[int, int]] = field(default_factory=list)
    skip: list[tuple[int, int]] = field(default_factory=list)
    texts: list[tuple[int, int]] = field(default_factory=list)
    hubs: int = 0


def add_number(places: dict[str, list[tuple[int, ...]]], run: list[tuple[int, str]]) -> None:
    """Note which tokens of a run of neighbours hold each of the ``NUMBER_DIGITS`` digits that
    start or end with a token."""
    digits, owners = "".join(part for _, part in run), [node for node, part in run for _ in part]
    starts, at = set(), 0
    for _, part in run:
        starts |= {at, at + len(part) - NUMBER_DIGITS}
        at += len(part)
    for start in starts:
        if 0 <= start <= at - NUMBER_DIGITS:
            end = start + NUMBER_DIGITS
            places.setdefault(digits[start:end], []).append(tuple(owners[start:end]))


def word_before(text: str, start: int) -> str:
    """The last word before ``start``, in lower case."""
    reach = 24
    while True:
        words = text[max(0, start - reach):start].split()
        if len(words) > 1 or reach >= start:
            return words[-1].lower() if words else ""
        reach *= 2


def add_text(graph: Graph, text: str) -> None:
    """Add the text's tokens that hold a digit or at sign."""
    places: dict[str, list[tuple[int, ...]]] = {}
    run: list[tuple[int, str]] = []
    first, hubs = len(graph.spans), graph.hubs
    end, sign = 0, _SIGN.search(text)
    while sign:
        start, before = sign.start(), end
        while start > before and not text[start - 1].isspace():
            start -= 1
        end = _TOKEN_END.search(text, sign.end()).start()
        token, node = text[start:end], len(graph.spans)
        digits = "".join(_DIGIT.findall(token))
        shape = re.sub(r"[0-9]+", "9", re.sub(r"[^\W0-9]+", "a", token))
        graph.features.append([crc32(f.encode()) % FEATURES for f in (
            "bias", f"shape {shape}", f"first {token[0]}", f"digits {min(len(digits), 20)}",
            f"dots {min(token.count('.'), 4)}", f"at {'@' in token}", f"word {word_before(text, start)}")])
        graph.spans.append((start, end))
        near = before > 0 and text[before:start].isspace()
        if near:
            graph.chain.append((node - 1, node))
        if not near or "@" in token:
            add_number(places, run)
            run = []
        if "@" in token:
            places.setdefault(token.lower().strip(".,;:!?"), []).append((node,))
        else:
            run.append((node, digits))
        sign = _SIGN.search(text, end)
    add_number(places, run)
    shared = {tuple(sorted({*nodes})) for same in places.values() if len(same) > 1 for nodes in zip(*same)}
    for nodes in sorted(shared):
        if len(nodes) > 1:
            graph.skip += [(node, graph.hubs) for node in nodes]
            graph.hubs += 1
    graph.texts.append((len(graph.spans) - first, graph.hubs - hubs))


def token_labels(tokens: list[tuple[int, int]], spans: list[tuple[str, int, int]]) -> np.ndarray:
    """The label of each token by the spans of one text that touch it, 0 without any."""
    labels = np.zeros(len(tokens), int)
    if len(tokens) and spans:
        starts, ends = np.array(tokens).T
        for label in range(len(KINDS), 0, -1):
            own = np.array([(a, b) for kind, a, b in spans if kind == KINDS[label - 1]], int).reshape(-1, 2)
            at = np.searchsorted(own[:, 1], starts, "right")
            labels[np.append(own[:, 0], np.iinfo(int).max)[at] < ends] = label
    return labels


def with_hubs(graph: Graph, labels: np.ndarray) -> np.ndarray:
    """The labels of tokens, then hubs. A hub is what any of its tokens is known to be."""
    hubs = np.zeros(graph.hubs, int)
    if graph.skip:
        token, hub = np.array(graph.skip).T
        np.maximum.at(hubs, hub, labels[token])
    return np.concatenate([labels, hubs])


def _sums(parts: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
    return np.stack([np.bincount(at, column, n) for column in parts.T], axis=1)


def _normal(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


@dataclass
class SkipChainField:
    """Potentials of features (by label) and of links (by both ends' labels). Label 0 is none."""

    unary: np.ndarray
    chain: np.ndarray
    skip: np.ndarray

    @classmethod
    def learn(cls, graph: Graph, labels: np.ndarray, steps: int = 300, decay: float = 1e-3) -> SkipChainField:
        """Maximise the pseudo-likelihood of the labels of tokens and hubs by adaptive gradient steps."""
        size = len(KINDS) + 1
        field = cls(np.zeros((FEATURES, size)), np.zeros((size, size)), np.zeros((size, size)))
        if not len(labels):
            return field
        features, truth, tokens = np.array(graph.features), np.eye(size)[labels], len(graph.spans)
        links = []
        for pairs, table in ((graph.chain, field.chain), (graph.skip, field.skip)):
            ends = np.array(pairs, int).reshape(-1, 2)
            ends[:, 1] += tokens * (table is field.skip)
            links.append((np.concatenate([ends, ends[:, ::-1]]), table))
        squares = [np.full_like(t, 1e-6) for t in (field.unary, field.chain, field.skip)]
        for _ in range(steps):
            scores = np.zeros(truth.shape)
            scores[:tokens] = field.unary[features].sum(axis=1)
            for ends, table in links:
                scores += _sums(table[labels[ends[:, 0]]], ends[:, 1], len(labels))
            error = (truth - _normal(scores)) / len(labels)
            unary = _sums(np.repeat(error[:tokens], features.shape[1], axis=0), features.ravel(), FEATURES)
            slopes = [unary] + [_sums(error[ends[:, 1]], labels[ends[:, 0]], size) for ends, _ in links]
            for i, (table, slope, square) in enumerate(zip((field.unary, field.chain, field.skip), slopes, squares)):
                slope = slope - decay * table / len(labels)
                slope = slope if i == 0 else (slope + slope.T) / 2
                square += slope ** 2
                table += 0.3 * slope / np.sqrt(square)
        return field

    def beliefs(self, graph: Graph, known: np.ndarray) -> np.ndarray:
        """Probability of each label for each token, given the tokens' ``known`` labels. Each
        text's messages pass until they settle, whatever other texts there are."""
        tokens, n = len(graph.spans), len(graph.spans) + graph.hubs
        if not tokens:
            return np.zeros((0, len(KINDS) + 1))
        unary = np.zeros((n, len(KINDS) + 1))
        unary[:tokens] = self.unary[np.array(graph.features)].sum(axis=1)
        known = with_hubs(graph, known)
        sure = np.flatnonzero(known)
        unary[sure, known[sure]] += CERTAIN
        skip = np.array(graph.skip, int).reshape(-1, 2) + [0, tokens]
        one_way = np.concatenate([np.array(graph.chain, int).reshape(-1, 2), skip])
        source, target = np.concatenate([one_way, one_way[:, ::-1]]).T
        kind = np.tile(np.repeat([0, 1], [len(graph.chain), len(skip)]), 2)
        potential = np.exp(np.stack([self.chain, self.skip]))
        counts = np.array(graph.texts)
        text = np.concatenate([np.repeat(np.arange(len(counts)), counts[:, i]) for i in (0, 1)])[source]
        sent, active, step, rounds = np.zeros((len(source), unary.shape[1])), np.arange(len(source)), 1.0, 0
        while len(active):
            half = len(active) // 2  # a link's two directions stay in the same places of both halves
            old = sent[active]
            total = unary + _sums(old, target[active], n)
            outgoing = _normal(total[source[active]] - np.roll(old, half, axis=0))
            new = np.log(_normal(np.log(np.einsum("ea,eab->eb", outgoing, potential[kind[active]]))) + 1e-30)
            sent[active] = new = old + step * (new - old)
            moving = np.zeros(len(counts), bool)
            moving[text[active[np.abs(np.exp(new) - np.exp(old)).max(axis=1) > SETTLED]]] = True
            active = active[moving[text[active]]]
            rounds += 1
            step *= 0.9 if rounds > FREE_ROUNDS else 1
        return _normal(unary + _sums(sent, target, n))[:tokens]


def learn_field(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                sample: int = SAMPLE_DOCUMENTS) -> SkipChainField:
    """Learn from the patterns' own finds in about ``sample`` documents of up to
    ``SAMPLE_CHARS`` characters, drawn by a hash of id and text."""
    share = min(1.0, sample / max(docs.count(), 1))
    drawn = docs.where(F.length(text_col) <= SAMPLE_CHARS).where(
        F.shiftrightunsigned(F.xxhash64(F.lit("sample"), id_col, text_col), 11) < F.lit(share * (1 << 53)))
    graph, labels = Graph(), [np.zeros(0, int)]
    for row in sorted(drawn.select(text_col).collect()):
        first = len(graph.spans)
        add_text(graph, row[0])
        labels.append(token_labels(graph.spans[first:], pattern_spans(row[0])))
    # A repeat that the patterns miss is still what its other occurrences are.
    labels = with_hubs(graph, np.concatenate(labels))
    for token, hub in graph.skip:
        labels[token] = labels[token] or labels[len(graph.spans) + hub]
    return SkipChainField.learn(graph, labels)


def field_spans(text: str, tokens: list[tuple[int, int]], beliefs: np.ndarray,
                known: list[tuple[str, int, int]], least: float) -> list[tuple[str, int, int]]:
    """Spans of tokens that the field is sure of and no pattern touches; neighbours of one
    kind are one span. A span needs an at sign or seven digits to identify anyone."""
    taken = sorted((a, b) for _, a, b in known)
    found: list[list] = []
    i = 0
    for (start, end), belief in zip(tokens, beliefs):
        while i < len(taken) and taken[i][1] <= start:
            i += 1
        label = int(belief.argmax())
        if not label or belief[label] < least or i < len(taken) and taken[i][0] < end:
            continue
        if found and found[-1][0] == KINDS[label - 1] and text[found[-1][2]:start].isspace():
            found[-1][2] = end
        else:
            found.append([KINDS[label - 1], start, end])
    out = []
    for kind, start, end in found:
        while start < end and not (text[start].isalnum() or text[start] in "+("):
            start += 1
        while start < end and not text[end - 1].isalnum():
            end -= 1
        if "@" in text[start:end] or len(_DIGIT.findall(text[start:end])) > 6:
            out.append((kind, start, end))
    return out


def redacted(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with each span replaced by its kind, such as ``[email]``; of spans that
    overlap, the first names the kind for all."""
    out, at = [], 0
    for start, end, kind in sorted((a, b, k) for k, a, b in spans):
        if start >= at:
            out += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def find_personal_data(docs: DataFrame, field: SkipChainField, text_col: str = "text",
                       least_belief: float = 0.9, drop: tuple[str, ...] = ()) -> DataFrame:
    """Add ``base_spans`` (by patterns), ``spans`` (all) and ``redacted_text`` to each row.

    Offsets count code points, the end is exclusive; spans go by kind, then start. Null
    and empty texts have none and stay as they are. Existing columns with the added
    names are replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(field)

    def start():
        model = sent.value

        def apply(batch):
            values = texts(batch, text_col)
            graph, bounds, known = Graph(), [0], [np.zeros(0, int)]
            base = [pattern_spans(text) for text in values]
            for text, spans in zip(values, base):
                add_text(graph, text)
                known.append(token_labels(graph.spans[bounds[-1]:], spans))
                bounds.append(len(graph.spans))
            beliefs = model.beliefs(graph, np.concatenate(known))
            every, clean = [], []
            for text, spans, a, b in zip(values, base, bounds, bounds[1:]):
                more = field_spans(text, graph.spans[a:b], beliefs[a:b], spans, least_belief) if b > a else []
                every.append(sorted(spans + more, key=lambda s: (KINDS.index(s[0]), s[1])))
                clean.append(redacted(text, every[-1]) if every[-1] else text)
            there = batch.column(text_col).is_valid().to_pylist()
            return [base, every, [text if ok else None for text, ok in zip(clean, there)]]
        return apply

    return map_batches(docs, text_col, f"base_spans {SPANS}, spans {SPANS}, redacted_text string", start, drop)


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark, data_dir: str) -> DataFrame:
    """Counts of well-formed personal data in every document, a digest of their places, and all spans."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(docs, learn_field(docs), drop=("text",))
    kinds = F.transform("base_spans", lambda s: s["kind"])
    return found.select(
        "doc_id", *[F.size(F.filter(kinds, F.lit(k).eqNullSafe)).cast("long").alias(f"n_{k}") for k in KINDS],
        F.sha2(spans_text(F.col("base_spans")), 256).alias("base_sha256"), spans_text(F.col("spans")).alias("spans"))
