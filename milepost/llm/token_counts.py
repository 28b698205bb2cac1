"""Token counts by merging many words at once, in order of rank.

All new words of a run of texts lie behind one another in flat arrays of
symbols.  In every round each word applies its own best pair, all words
together, until no word has a pair left; the surviving symbols are its tokens.
The counts equal those of the SentencePiece library.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.llm.pieces import MARK, Pieces, load_pieces, marked_units, tokenizer_file
from milepost.llm.storage import read_columns
from milepost.llm.unit_table import UnitTable

MODEL = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
_NEVER = np.iinfo(np.int32).max


class RankMerger:
    """Merges of a BPE vocabulary as sorted arrays: pair of symbols, its rank, its outcome."""

    def __init__(self, pieces: Pieces):
        order = sorted(pieces.scores, key=lambda piece: -pieces.scores[piece])
        characters = {c for piece in order for c in piece} - pieces.ids.keys()
        self._symbol = {text: i for i, text in enumerate([*order, *characters])}
        self._is_piece = np.arange(len(self._symbol)) < len(order)
        self._count = len(self._symbol) + 1
        merges = sorted((self._symbol[piece[:cut]] * self._count + self._symbol[piece[cut:]], rank)
                        for rank, piece in enumerate(order) for cut in range(1, len(piece))
                        if piece[:cut] in self._symbol and piece[cut:] in self._symbol)
        self._pairs = np.array([pair for pair, _ in merges] + [np.iinfo(np.int64).max])
        self._ranks = np.array([rank for _, rank in merges] + [_NEVER], np.int32)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, which is also the symbol it makes."""
        key = left.astype(np.int64) * self._count + right
        at = np.searchsorted(self._pairs, key)
        return np.where(self._pairs[at] == key, self._ranks[at], _NEVER)

    def count(self, words: list[str], one_by_one: bool = False) -> np.ndarray:
        """Number of tokens of each word; words are not empty."""
        text = "".join(words)
        code = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        known, place = np.unique(code, return_inverse=True)
        symbols = np.array([self._symbol.get(chr(c), self._count - 1) for c in known], np.int64)[place]
        size = 1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF)
        tokens = np.where(np.append(self._is_piece, False)[symbols], 1, size)
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        totals, doubtful = np.zeros(len(words), np.int64), np.zeros(len(words), bool)

        def ranks_at(at: np.ndarray) -> np.ndarray:
            after = np.minimum(at + 1, len(word) - 1)
            return np.where((after > at) & (word[after] == word[at]), self._rank(symbols[at], symbols[after]), _NEVER)

        ranks = ranks_at(np.arange(len(word)))
        while len(word):
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            length = np.diff(np.append(first, len(word)))
            best = np.minimum.reduceat(ranks, first)
            done = best == _NEVER
            if done.any():
                totals[word[first[done]]] = np.add.reduceat(tokens, first)[done]
                stay = np.repeat(~done, length)
                word, symbols, tokens, ranks = word[stay], symbols[stay], tokens[stay], ranks[stay]
                best, length = best[~done], length[~done]
                if not len(word):
                    break
            chosen = ranks == np.repeat(best, length)
            at = np.flatnonzero(chosen)
            if one_by_one:
                at = at[np.append(True, word[at[1:]] != word[at[:-1]])]
            else:  # of overlapping pairs, as in "aaa", every other one from the left
                begins = np.append(True, np.diff(at) > 1)
                at = at[(at - np.maximum.accumulate(np.where(begins, at, 0))) % 2 == 0]
            symbols[at], tokens[at] = ranks[at], 1
            made = ranks[at]
            stay = np.ones(len(word), bool)
            stay[at + 1] = False
            at = np.cumsum(stay)[at] - 1
            word, symbols, tokens, ranks = word[stay], symbols[stay], tokens[stay], ranks[stay]
            before = np.maximum(at - 1, 0)
            ranks[at], ranks[before] = ranks_at(at), ranks_at(before)
            # A new pair ahead of the one just applied may have come in between its other places.
            early = np.minimum(ranks[at], np.where(word[before] == word[at], ranks[before], _NEVER)) < made
            doubtful[word[at[early]]] = True
        if doubtful.any() and not one_by_one:
            again = np.flatnonzero(doubtful)
            totals[again] = self.count([words[i] for i in again], one_by_one=True)
        return totals


@lru_cache(maxsize=1)
def _counter(model: bytes) -> UnitTable:
    merger = RankMerger(load_pieces(model))

    def encode_units(units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return merger.count([unit.replace(" ", MARK) for unit in units]), np.ones(len(units), np.int64)

    return UnitTable(marked_units, encode_units)


def count_tokens(documents: DataFrame, model: bytes, limit: int = TOKEN_LIMIT) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` for each row of ``documents (doc_id, text)``.

    ``model`` is the content of a SentencePiece BPE model with byte fallback.  A
    null or empty text has no bytes and no tokens.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def counted(batches):
        table = _counter(shared.value)
        for batch in batches:
            texts = [text or "" for text in batch.column(1).to_pylist()]
            sums = [np.zeros(0, np.int64)]
            for values, sizes in table.encode(texts):
                total = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
                ends = np.cumsum(sizes)
                sums.append(total[ends] - total[ends - sizes])
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(np.concatenate(sums))],
                                             ["doc_id", "n_bytes", "n_tokens"])

    texts = documents.select(F.col("doc_id").cast("long"), "text",
                             F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return (texts.mapInArrow(counted, "doc_id long, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))


def count_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of the whole ``documents`` table."""
    return count_tokens(read_columns(spark, tables_dir, "documents", "doc_id", "text"), tokenizer_file(MODEL))
