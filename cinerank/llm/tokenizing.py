"""Token ids of whole texts, with a bounded cache of the pieces between spaces."""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Callable
from functools import lru_cache

CACHED_PIECES = 400_000
LONGEST_CACHED = 48
_spaces = re.compile(r"\s\s|\s$").search
_space_run = re.compile(r" \s").search
_before_words = re.compile(r" (?=\S)").split


def tokenizer_path(name: str) -> str:
    """The path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _byte_letters() -> dict[int, str]:
    """The printable letter that byte-level vocabularies use for each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + n) for n, b in enumerate(others)}


class Encoder:
    """Encodes texts as ``Tokenizer.encode(text, add_special_tokens=False)`` does.

    A byte-level tokenizer always starts a new piece at a single space before a
    word, so each such piece can be encoded once and looked up afterwards.
    Texts that hold a special token's string, and all texts of tokenizers of
    another kind, go through the library whole.
    """

    def __init__(self, path: str, value: Callable[[list[int]], object]):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.value = value
        self.model = self.tokenizer.model
        self.letters = _byte_letters()
        settings = json.loads(self.tokenizer.to_str())
        split = settings["pre_tokenizer"] or {}
        self.special = [t["content"] for t in settings["added_tokens"]]
        self.line_feed = self.whole("\n")
        self.by_piece = (settings["normalizer"] is None and split.get("type") == "ByteLevel"
                         and split["use_regex"] and not split["add_prefix_space"]
                         and settings["model"]["type"] == "BPE" and not settings["model"].get("dropout"))

    def whole(self, text: str):
        return self.value(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def pieces(self, text: str) -> list[str] | None:
        """The text cut before each word, without the space there; None if it must be encoded whole."""
        if not self.by_piece or any(s in text for s in self.special):
            return None
        return _before_words(text) if _space_run(text) else text.split(" ")

    def after_space(self, piece: str):
        """The value of a space and the piece after it, or of a piece that itself starts with a line feed."""
        before, word = ("\n", piece[1:]) if piece[:1] == "\n" else ("", " " + piece)
        if word[not before:].isalpha() and max(word) < "Ԁ":  # one run of letters: no need to search for its parts
            letters = word.encode().decode("latin-1").translate(self.letters)
            found = self.value([t.id for t in self.model.tokenize(letters)])
            return self.line_feed + found if before else found
        return self.whole(before + word)


class Pieces(dict):
    """Values of pieces seen by this worker; goes back to its first entries when full."""

    def __init__(self, encoder: Encoder, frequent: dict | None = None):
        super().__init__(frequent or {})
        self.encoder, self.frequent = encoder, frequent or {}
        self.marks = {mark: encoder.whole(mark) for mark in ",."}

    def __missing__(self, piece: str):
        if piece[-1:] in self.marks and "A" <= piece[-2:-1] < "Ԁ" and piece[-2].isalpha():
            return self[piece[:-1]] + self.marks[piece[-1]]
        if (feed := piece.find("\n", 1)) > 0 and not _spaces(piece):  # a lone line feed stands alone, too
            return self[piece[:feed]] + self[piece[feed:]]
        found = self.encoder.after_space(piece)
        if len(piece) <= LONGEST_CACHED:
            if len(self) >= CACHED_PIECES + len(self.frequent):
                self.clear()
                self.update(self.frequent)
            self[piece] = found
        return found


def id_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=2)
def _id_pieces(path: str) -> Pieces:
    return Pieces(Encoder(path, id_bytes))


def encode(path: str, text: str | None) -> bytes:
    """A text's token ids as little-endian unsigned 32-bit integers; a null text has none."""
    if not text:
        return b""
    known = _id_pieces(path)
    pieces = known.encoder.pieces(text)
    if pieces is None:
        return known.encoder.whole(text)
    return known.encoder.whole(pieces[0]) + b"".join(map(known.__getitem__, pieces[1:]))
