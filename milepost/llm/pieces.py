"""Vocabulary of a SentencePiece model, and the units its pieces never cross."""

from __future__ import annotations

import os
import re
from functools import lru_cache

import sentencepiece

MARK = "▁"  # how pieces write a space
_UNITS = re.compile(r" *[^ \n]+|\n| +")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a vocabulary file in ``folder``, or else in the folder ``TOKENIZER_DIR`` names.

    The driver reads it and sends it along, so executors need no such folder.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


class Pieces:
    """Text pieces with ids and scores, bytes of every id, and byte ids for other characters."""

    def __init__(self, model: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(library.get_piece_size())
        names = library.id_to_piece(list(ids))
        special = [library.is_control(i) or library.is_unknown(i) or library.is_unused(i) for i in ids]
        self.byte_ids = {int(names[i][3:5], 16): i for i in ids if library.is_byte(i)}
        self.ids = {names[i]: i for i in ids if not special[i] and not library.is_byte(i)}
        self.scores = {name: library.get_score(i) for name, i in self.ids.items()}
        self.unknown_id = library.unk_id()
        own_bytes = {i: bytes([value]) for value, i in self.byte_ids.items()}
        self.bytes = [b"" if special[i] else own_bytes.get(i) or names[i].replace(MARK, " ").encode() for i in ids]
        if any("\n" in name or MARK in name.lstrip(MARK) for name in self.ids):
            raise ValueError("the model has pieces that cross words or lines")
        if len(self.byte_ids) != 256:
            raise ValueError("the model has no piece for every byte")


@lru_cache(maxsize=1)
def load_pieces(model: bytes) -> Pieces:
    return Pieces(model)


def marked_units(text: str) -> list[str]:
    """Words with the marked spaces before them, and line ends, of a text with its leading mark."""
    return _UNITS.findall(" " + text.replace(MARK, " ")) if text else []
