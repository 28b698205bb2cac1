"""Encoding into the pieces of a byte-pair model by a search shared between words.

The model joins neighbouring pieces by rank, the leftmost first, until no join is
left.  Whether two pieces can stand side by side at the end depends on these two
alone, and each prefix of a word has exactly one last piece that may follow the
piece before it.  The distinct words of a run of texts are sorted, which lines them
up as a depth-first walk through their trie: each word keeps the last pieces of the
prefix it has in common with the word before and only finds the rest.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.llm.pieces import MARK, Pieces, load_pieces, marked_units, tokenizer_file
from milepost.llm.storage import read_columns
from milepost.llm.unit_table import UnitTable

MODEL = "piece_bpe_32k.model"
PAIRS_KEPT = 1 << 19  # bounds a worker's memory
_NEVER = 1 << 62  # above every rank


class PieceSearch:
    """The pieces as a trie: ``character -> [what may follow, id]``, without an id where no piece ends."""

    def __init__(self, pieces: Pieces):
        self._byte_ids, self._root = pieces.byte_ids, {}
        joined = sorted((text for text in pieces.ids if len(text) > 1), key=lambda text: (-pieces.scores[text], len(text)))
        places = {score: place for place, score in enumerate(sorted({pieces.scores[text] for text in joined}, reverse=True))}
        # When a piece is joined; characters are there from the start.
        self._rank = dict.fromkeys(pieces.ids, -1) | {text: places[pieces.scores[text]] for text in joined}
        self._halves: dict[str, tuple[str, str]] = {}
        for text in joined:
            for cut in range(1, len(text)):
                left, right = text[:cut], text[cut:]
                if self._made(left) and self._made(right) and self._stay_apart(left, right, self._rank[text]):
                    self._halves[text] = left, right
                    break
        self._text, self._pairs = {id_: text for text, id_ in pieces.ids.items()}, {}
        for text, id_ in pieces.ids.items():
            if self._made(text):
                following = self._root
                for character in text:
                    node = following.setdefault(character, [{}, None])
                    following = node[0]
                node[1] = id_

    def _made(self, text: str) -> bool:
        """Whether joins lead to this piece."""
        return text in self._halves or len(text) == 1 and text in self._rank

    def _stay_apart(self, left: str, right: str, before: int = _NEVER) -> bool:
        """Whether no join of a rank below ``before`` crosses the place where two pieces meet.

        The joins that made the pieces are undone from the last to the first.
        """
        rank = self._rank
        while rank.get(left + right, _NEVER) >= before:
            if rank[left] > rank[right]:
                before, left = rank[left], self._halves[left][1]
            elif rank[right] >= 0:  # of equal ranks the join further left comes first
                before, right = rank[right] + 1, self._halves[right][0]
            else:
                return True
        return False

    def _may_follow(self, last: int | None, id_: int) -> bool:
        if last is None:
            return True
        found = self._pairs.get((last, id_))
        if found is None:
            if len(self._pairs) >= PAIRS_KEPT:
                self._pairs.clear()
            found = self._pairs[last, id_] = self._stay_apart(self._text[last], self._text[id_])
        return found

    def segment(self, words: list[str]) -> list[list[int]]:
        """Token ids of each distinct word."""
        found: dict[str, list[int]] = {}
        root, may_follow = self._root, self._may_follow
        # After each character: where the last piece begins, its id, and pieces that may go on.
        reached, before = [(0, None, ())], ""
        for word in sorted(words):
            shared = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            del reached[shared + 1:]
            _, last, still_open = reached[shared]
            for at in range(shared, len(word)):
                character, onward, begin, own = word[at], [], at, None
                for since, previous, following in (*still_open, (at, last, root)):
                    if character in following:
                        following, id_ = following[character]
                        if own is None and id_ is not None and may_follow(previous, id_):
                            begin, own = since, id_
                        if following:
                            onward.append((since, previous, following))
                reached.append((begin, own, onward))
                last, still_open = own, onward
            ids, at = [], len(word)
            while at:
                begin, last, _ = reached[at]
                if last is None:
                    ids += [self._byte_ids[byte] for byte in reversed(word[begin:at].encode())]
                else:
                    ids.append(last)
                at = begin
            ids.reverse()
            found[word] = ids
            before = word
        return [found[word] for word in words]


@lru_cache(maxsize=1)
def _encoder(model: bytes) -> UnitTable:
    search = PieceSearch(load_pieces(model))

    def encode_units(units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = search.segment([unit.replace(" ", MARK) for unit in units])
        return np.fromiter(chain.from_iterable(ids), np.int32), np.fromiter(map(len, ids), np.int64, len(ids))

    return UnitTable(marked_units, encode_units)


def decode(ids: list[int], pieces: Pieces) -> str:
    """Text of token ids; the space that encoding puts before a text goes."""
    text = b"".join(map(pieces.bytes.__getitem__, ids)).decode("utf-8", "replace")
    return text[1:] if text.startswith(" ") else text


def encode_documents(documents: DataFrame, model: bytes) -> DataFrame:
    """``doc_id``, ``token_ids``, ``n_tokens`` and ``restored`` for each row of ``documents (doc_id, text)``.

    ``model`` is the content of a SentencePiece model with byte fallback.
    ``restored`` tells whether decoding gives the text back; only texts that
    hold the mark U+2581 themselves come back with spaces instead.  A null or
    empty text has no tokens and is restored as empty.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def encoded(batches):
        table, pieces = _encoder(shared.value), load_pieces(shared.value)
        for batch in batches:
            doc_ids, done = batch.column(0), 0
            texts = [text or "" for text in batch.column(1).to_pylist()]
            for values, sizes in table.encode(texts):
                ends = np.concatenate(([0], np.cumsum(sizes)))
                restored = [decode(values[a:b].tolist(), pieces) == text
                            for a, b, text in zip(ends[:-1], ends[1:], texts[done:done + len(sizes)])]
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.slice(done, len(sizes)),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values)),
                     pa.array(sizes, pa.int64()), pa.array(restored)],
                    ["doc_id", "token_ids", "n_tokens", "restored"])
                done += len(sizes)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encoded, "doc_id long, token_ids array<int>, n_tokens long, restored boolean")


def encode_document_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of the whole ``documents`` table, each checked by decoding."""
    return encode_documents(read_columns(spark, tables_dir, "documents", "doc_id", "text"), tokenizer_file(MODEL))
