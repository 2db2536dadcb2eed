"""Token ids of whole texts under a word-level BPE file of the ``tokenizers`` library.

Such a file drops white space and merges within words only, so a word has the same ids
wherever it stands. Each word is merged once while it is remembered.
"""

from __future__ import annotations

import json
from array import array

import numpy as np
import regex

REMEMBERED_WORDS = 600_000
# Anything but line breaks, spaces and visible Latin-1 characters. The normal form leaves those
# as they are, and each has one lower-case form.
ODD = regex.compile(r"[^\n\x20-\x7E\xA1-\xAC\xAE-\xFF]")


class WordTokens:
    """Gives the ids of the library's ``encode`` without the special tokens it could add."""

    def __init__(self, spec: str) -> None:
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(spec)
        parts = json.loads(spec)
        steps = [s["type"] for s in (parts["normalizer"] or {}).get("normalizers", [])]
        split, *after = (parts["pre_tokenizer"] or {}).get("pretokenizers", [{}])
        self.special = [t["content"] for t in parts["added_tokens"]]
        self.by_word = (steps == ["NFC", "Replace", "Lowercase"] and split.get("type") == "Split"
                        and split["behavior"] == "Removed" and split["invert"]
                        and [a["type"] for a in after] == ["ByteLevel"] and not after[0]["use_regex"]
                        and not after[0]["add_prefix_space"] and parts["post_processor"] is None)
        self.known: dict[str, bytes] = {}
        self.known_pieces: dict[str, bytes] = {}
        if self.by_word:
            self.pieces = regex.compile(split["pattern"]["Regex"])
            # How the file writes the bytes of Latin letters and signs.
            self.letters = {c: "".join(s for s, _ in self.library.pre_tokenizer.pre_tokenize_str(chr(c)))
                            for c in range(256) if chr(c).isprintable() and c != 32}

    def merged(self, piece: str) -> bytes:
        """The ids of a piece in lower case, merged by the file's own model."""
        written = piece if piece.isascii() else piece.translate(self.letters)
        return array("i", [token.id for token in self.library.model.tokenize(written)]).tobytes()

    def word(self, word: str) -> bytes:
        if ODD.search(word):
            return self.whole(word).tobytes()
        pieces = self.pieces.findall(word.lower())
        for piece in pieces:
            if piece not in self.known_pieces:
                self.known_pieces[piece] = self.merged(piece)
        return b"".join(map(self.known_pieces.__getitem__, pieces))

    def whole(self, text: str) -> np.ndarray:
        return np.array(self.library.encode(text, add_special_tokens=False).ids, np.int32)

    def encode(self, text: str) -> np.ndarray:
        """The ids as 32-bit integers. Special strings in the text give their reserved ids."""
        if not self.by_word or any(s in text for s in self.special):
            return self.whole(text)
        for known in (self.known, self.known_pieces):
            if len(known) > REMEMBERED_WORDS:
                known.clear()
        known = self.known
        words = text.replace("\n", " ").split(" ")
        for word in set(words).difference(known):
            known[word] = self.word(word)
        return np.frombuffer(b"".join(map(known.__getitem__, words)), np.int32)
