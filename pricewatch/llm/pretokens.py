"""Split texts into the pieces that a BPE tokenizer merges on their own.

Two of the public tokenizer layouts are covered: byte-level BPE, whose pieces
carry their leading space, and lower-cased BPE with word ends, which drops white
space. Text in Latin letters is split with one regular expression; any other
text is split by the tokenizer's own normalizer and pre-tokenizer, so pieces are
exact for every alphabet.
"""

from __future__ import annotations

import json
import os
import re
from array import array

from tokenizers import Tokenizer

LETTER, NUMBER, SPACE = "A-Za-zªµºÀ-ÖØ-öø-ʯ", "0-9²³¹¼½¾", "\t-\r \x85\xa0"
REMEMBERED_WORDS = 600_000
UNUSUAL = re.compile("[^\x00-ʯ‐-‧€]")
WITH_SPACE = re.compile(
    f"'(?:[stmd]|re|ve|ll)| ?[{LETTER}]+| ?[{NUMBER}]+| ?[^{SPACE}{LETTER}{NUMBER}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORDS = re.compile(f" ?[^{WHITE}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+")
IRREGULAR = re.compile("[^\n!-~¡-ʯ‐-‧€ ]")
WITHOUT_SPACE = re.compile(f"'(?:[stmd]|re|ve|ll)|[{LETTER}]+|[{NUMBER}]|[^{SPACE}{LETTER}{NUMBER}]+")


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Pieces:
    """Callable text -> list of pieces; special tokens in a text are pieces of their own."""

    def __init__(self, tokenizer_json: str):
        layout = json.loads(tokenizer_json)
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one worker per core already
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = {t["content"]: t["id"] for t in layout["added_tokens"]}
        self.cut = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.merge = self.tokenizer.model.tokenize
        self.letters = {b: letter for letter, b in byte_letters().items()}
        self.lower = layout["normalizer"] is not None
        self.find = (WITHOUT_SPACE if self.lower else WITH_SPACE).findall

    def __call__(self, text: str) -> list[str]:
        if text.isascii() and "<|" not in text:
            return self.find(text.lower() if self.lower else text)
        if self.cut and "<|" in text and self.cut.search(text):
            return [p for part in self.cut.split(text) for p in ([part] if part in self.special else self._split(part))]
        return self._split(text)

    def words(self, text: str) -> list[str]:
        """Longer parts, cut at white space only; their pieces are the pieces of the text."""
        if self.cut and "<|" in text and self.cut.search(text):
            return self(text)
        if "  " in text or " \n" in text or text[-1:] == " " or IRREGULAR.search(text):
            return WORDS.findall(text)
        return text.replace(" ", "\0 ").split("\0")  # every space starts a word

    def _split(self, text: str) -> list[str]:
        if UNUSUAL.search(text):
            if self.lower:
                text = self.tokenizer.normalizer.normalize_str(text)
            return [text[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]
        return self.find(text.lower() if self.lower else text)

    def encode(self, pieces: list[str]) -> list[list[int]]:
        """The ids of each piece on its own; pieces need no second splitting, so only merges run."""
        return [[self.special[p]] if p in self.special else [t.id for t in self.merge(self._spell(p))] for p in pieces]

    def _spell(self, piece: str) -> str:
        """The piece in the printable letters of a byte-level vocabulary."""
        if piece.isascii() and piece.isprintable():  # only the space has another letter
            return piece.replace(" ", self.letters[32])
        return piece.encode().decode("latin-1").translate(self.letters)


class WordIds(dict):
    """Callable text -> its ids as little-endian 32-bit integers; a bounded number of words and pieces is remembered."""

    def __init__(self, tokenizer_json: str, most: int = REMEMBERED_WORDS):
        super().__init__()
        self.pieces, self.most = Pieces(tokenizer_json), most

    def __call__(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, self.pieces.words(text)))

    def __missing__(self, word: str) -> bytes:
        if len(self) > self.most:
            self.clear()
        found = []
        for piece in self.pieces(word):
            ids = self.get(piece)
            if ids is None:
                ids = self[piece] = array("I", self.pieces.encode([piece])[0]).tobytes()
            found.append(ids)
        self[word] = ids = b"".join(found)
        return ids


class PieceIds(dict):
    """Callable text -> its ids as little-endian 32-bit integers; only pieces are remembered, which are fewer than words."""

    def __init__(self, tokenizer_json: str, most: int = REMEMBERED_WORDS):
        super().__init__()
        self.pieces, self.most = Pieces(tokenizer_json), most

    def __call__(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, self.pieces(text)))

    def __missing__(self, piece: str) -> bytes:
        if len(self) > self.most:
            self.clear()
        self[piece] = ids = array("I", self.pieces.encode([piece])[0]).tobytes()
        return ids


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """The text of tokenizer file ``name``, from ``folder`` or the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()
