"""Personal data in text: fixed patterns, and a character tagger for other spellings.

The patterns find e-mail addresses, IP addresses, card numbers and international
phone numbers in their standard spelling.  A bidirectional LSTM over characters
with a CRF on top adds others, such as phone numbers without a country code, and numbers that run into one another.  It
reads overlapping windows around every digit, ``@``, ``(at)`` and ``[at]``, as each of
these kinds holds one of them, and each character takes the label of the window in
which it lies most central.  A span that it adds must pass its kind's own rule and not
touch one that a pattern found.

The tagger is trained once per process, in a few seconds, on lines that this module
composes with labelled spans.
"""

from __future__ import annotations

import hashlib
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from milepost.llm.made_up import invented_words
from milepost.llm.recurrent import Adam, lstm, lstm_gradient
from milepost.llm.storage import read_columns

KINDS = ("email", "ip", "card", "phone")
CELL = 32  # a window is a cell of text and its neighbours on either side
UNITS = 16
STEPS, BATCH = 260, 48
WINDOWS_AT_ONCE = 2048

Span = tuple[str, int, int]

# Starting only where a run starts finds the same matches, without trying every place inside the run.
_EMAIL = re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")
_WRITTEN_AT = re.compile(r"[(\[]at[)\]]")


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_ip(text: str) -> bool:
    parts = [part.lstrip("0") for part in re.split(r"[^0-9]+", text)]
    return len(parts) == 4 and all(len(part) < 4 and int(part or 0) <= 255 for part in parts)


def _is_card(text: str) -> bool:
    digits = _NOT_DIGIT.sub("", text)
    return 13 <= len(digits) <= 19 and passes_luhn(digits)


def _is_phone(text: str) -> bool:
    return 9 <= len(_NOT_DIGIT.sub("", text)) <= 15


def _emails(text: str) -> list[Span]:
    found, at = [], text.find("@")
    while at >= 0:
        begin, end = text.rfind(" ", 0, at) + 1, text.find(" ", at)
        word = text[begin:end if end >= 0 else len(text)]
        done = 0
        while match := _EMAIL.search(word[done:]):  # the next one may begin right where the last ended
            found.append(("email", begin + done + match.start(), begin + done + match.end()))
            done += match.end()
        at = text.find("@", begin + len(word))
    return found


def pattern_spans(text: str) -> list[Span]:
    """Spans in standard spelling, by kind and then by place; ends are exclusive."""
    spans = _emails(text)
    for kind, pattern, good in (("ip", _IP, _is_ip), ("card", _CARD, _is_card), ("phone", _PHONE, _is_phone)):
        spans += [(kind, m.start(), m.end()) for m in pattern.finditer(text) if good(m.group())]
    return spans


# What a span that only the tagger found has to look like.
_ADDED = {
    "email": lambda t: re.fullmatch(r"[^\s@]+ ?(?:@|\(at\)|\[at\]) ?[^\s@]+(?:\.|\(dot\)|\[dot\])[^\s@]{2,}", t) is not None,
    "ip": lambda t: re.fullmatch(r"[0-9]{1,3}(?:(?:\[\.\]|\(\.\)| \. )[0-9]{1,3}){3}", t) is not None and _is_ip(t),
    "card": lambda t: re.fullmatch(r"[0-9]{4}(?:[./_ -]?[0-9]{2,7}){2,4}", t) is not None and _is_card(t),
    "phone": lambda t: re.fullmatch(r"(?:\+[0-9]{1,3}[ .-]?)?\(?[0-9]{3,5}\)?[ /.-][0-9]{3,4}[ .-][0-9]{3,4}", t) is not None and _is_phone(t),
}


def _codes(text: str) -> np.ndarray:
    """A number below 130 for each character: its ASCII code, or one for all other letters and signs."""
    return np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32), 129).astype(np.int64)


def _training_line(rng: np.random.Generator) -> tuple[str, np.ndarray]:
    """A made-up line of words, harmless numbers and labelled personal data."""
    digits = lambda n: "".join(map(str, rng.integers(0, 10, n)))
    words, plain = invented_words("aaeeiioouurnsthldcmbgfpvéñü", 9), invented_words("abcdefghijklmnoprstuvw", 8)
    word = lambda: words[int(rng.random() * len(words))]
    pick = lambda *options: options[rng.integers(len(options))]

    def card() -> str:
        number = digits(pick(12, 14, 15, 15, 15, 18))
        number += next(d for d in "0123456789" if passes_luhn(number + d))
        return pick("", "", " ", "-", ".").join(re.findall(".{1,4}", number))

    def phone() -> str:
        own = pick("({}) {}-{}", "{}-{}-{}", "{}.{}.{}", "{} {} {}").format(digits(3), digits(3), digits(4))
        return pick(f"+{rng.integers(1, 99)} ", f"+{rng.integers(1, 99)} ", "") + own

    def email() -> str:
        ascii_word = lambda: plain[int(rng.random() * len(plain))]
        name = ascii_word() + pick("", ".", "_") + pick("", ascii_word(), digits(2))
        return name.rstrip(".") + pick("@", "@", "@", "@", " (at) ") + ascii_word() + pick("", digits(1)) + pick(
            ".com", ".example.com", ".org", ".co.uk")

    def ip() -> str:
        return pick(".", ".", ".", "[.]").join(str(rng.integers(0, 256)) for _ in range(4))

    def harmless() -> str:
        return pick(lambda: digits(pick(1, 2, 4, 6, 8)), lambda: f"{rng.integers(1900, 2030)}-{digits(2)}-{digits(2)}",
                    lambda: f"{digits(1)}.{digits(1)}.{digits(2)}", lambda: f"{digits(3)},{digits(3)}.{digits(2)}",
                    lambda: "@" + word(), lambda: f"{digits(2)}:{digits(2)}:{digits(2)}", lambda: digits(22),
                    lambda: f"{word()}{digits(3)}", lambda: f"#{digits(5)}")()

    text, labels = "", []
    while len(text) < 3 * CELL:
        kind = rng.choice(6, p=[0.66, 0.09, 0.05, 0.07, 0.08, 0.05])
        piece = (word, email, ip, card, phone, harmless)[kind]()
        after = pick(" ", " ", " ", ", ", ". ", "\n")
        text += piece + after
        labels += [kind if kind < 5 else 0] * len(piece) + [0] * len(after)
    begin = rng.integers(0, len(text) - 3 * CELL + 1)
    return text[begin:begin + 3 * CELL], np.array(labels[begin:begin + 3 * CELL])


class Tagger:
    """Label scores for each character, and scores for what may follow what."""

    def __init__(self, seed: int = 11):
        rng, labels = np.random.default_rng(seed), len(KINDS) + 1
        scale = lambda *shape, by=0.2: rng.normal(0, by, shape).astype(np.float32)
        self.weights = {"forward": scale(130, 4 * UNITS), "backward": scale(130, 4 * UNITS),
                        "forward_state": scale(UNITS, 4 * UNITS), "backward_state": scale(UNITS, 4 * UNITS),
                        "out": scale(2 * UNITS + 1, labels), "follow": np.zeros((labels, labels), np.float32)}

    def _scores(self, codes: np.ndarray, keep: bool = False):
        """``codes`` has one window in each column."""
        w = self.weights
        ahead = lstm(w["forward"][codes], w["forward_state"], keep=keep)
        back = lstm(w["backward"][codes[::-1]], w["backward_state"], keep=keep)
        states = np.concatenate(((ahead[0] if keep else ahead), (back[0] if keep else back)[::-1],
                                 np.ones((*codes.shape, 1), np.float32)), axis=2)
        return (states @ w["out"], states, ahead, back) if keep else states @ w["out"]

    def label(self, codes: np.ndarray) -> np.ndarray:
        """The best label sequence of each window (column), by Viterbi."""
        scores, follow = self._scores(codes), self.weights["follow"]
        best, came = scores[0], np.empty(scores.shape, np.int8)
        for t in range(1, len(scores)):
            options = best[:, :, None] + follow
            came[t] = options.argmax(axis=1)
            best = options.max(axis=1) + scores[t]
        labels = np.empty(codes.shape, np.int8)
        labels[-1] = best.argmax(axis=1)
        for t in range(len(scores) - 1, 0, -1):
            labels[t - 1] = came[t][np.arange(codes.shape[1]), labels[t]]
        return labels

    def gradients(self, codes: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean negative log likelihood of ``labels``."""
        scores, states, ahead, back = self._scores(codes, keep=True)
        w, (times, windows) = self.weights, codes.shape

        def summed(x: np.ndarray, axis: int) -> np.ndarray:
            top = x.max(axis=axis, keepdims=True)
            return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)

        before, after = np.empty_like(scores), np.zeros_like(scores)
        before[0] = scores[0]
        for t in range(1, times):
            before[t] = summed(before[t - 1][:, :, None] + w["follow"], 1) + scores[t]
        for t in range(times - 2, -1, -1):
            after[t] = summed((after[t + 1] + scores[t + 1])[:, None, :] + w["follow"], 2)
        total = summed(before[-1], 1)
        d_scores = np.exp(before + after - total[:, None])
        np.subtract.at(d_scores, (np.arange(times)[:, None], np.arange(windows)[None, :], labels), 1)
        pairs = np.exp(before[:-1, :, :, None] + w["follow"] + (after[1:] + scores[1:])[:, :, None, :]
                       - total[:, None, None]).sum(axis=(0, 1))
        np.subtract.at(pairs, (labels[:-1].ravel(), labels[1:].ravel()), 1)
        d_scores /= windows
        d_states = d_scores @ w["out"].T
        found = {"follow": pairs / windows, "out": np.einsum("tbs,tbk->sk", states, d_scores)}
        for name, kept, d, seen in (("forward", ahead, d_states[:, :, :UNITS], codes),
                                    ("backward", back, d_states[::-1, :, UNITS:2 * UNITS], codes[::-1])):
            d_drive, found[f"{name}_state"] = lstm_gradient(d, kept[1], w[f"{name}_state"])
            found[name] = np.zeros_like(w[name])
            np.add.at(found[name], seen.ravel(), d_drive.reshape(-1, 4 * UNITS))
        return found


@lru_cache(maxsize=1)
def trained_tagger(seed: int = 11) -> Tagger:
    rng, tagger = np.random.default_rng(seed), Tagger(seed)
    adam = Adam(tagger.weights, 0.03)
    for step in range(STEPS):
        lines = [_training_line(rng) for _ in range(BATCH)]
        codes, labels = np.stack([_codes(t) for t, _ in lines], 1), np.stack([x for _, x in lines], 1)
        adam.step(tagger.gradients(codes, labels), share=1 - 0.9 * step / STEPS)
    return tagger


def tagged_spans(texts: list[str], tagger: Tagger) -> list[list[Span]]:
    """Spans that the tagger sees in each text, before any rule is applied."""
    padded, windows, place = [], [], []
    for number, text in enumerate(texts):
        codes = _codes(text)
        cells = -(-len(codes) // CELL)
        codes = np.pad(codes, (CELL, (cells + 1) * CELL - len(codes)), constant_values=ord(" "))
        padded.append(np.zeros(len(codes), np.int8))
        trigger = ((codes >= ord("0")) & (codes <= ord("9"))) | (codes == ord("@"))
        for match in _WRITTEN_AT.finditer(text):
            trigger[CELL + match.start()] = True
            codes[CELL + match.start()], codes[CELL + match.end() - 1] = ord("("), ord(")")  # the spelling it was trained on
        for cell in np.flatnonzero(trigger.reshape(-1, CELL).any(axis=1)) - 1:
            windows.append(codes[cell * CELL:(cell + 3) * CELL])
            place.append((number, cell * CELL))
    labels = [tagger.label(np.stack(windows[a:a + WINDOWS_AT_ONCE], 1)).T for a in range(0, len(windows), WINDOWS_AT_ONCE)]
    labels = np.concatenate(labels) if labels else np.zeros((0, 3 * CELL), np.int8)
    middle = slice(CELL, 2 * CELL)
    for (number, at), found in zip(place, labels):
        for side in (slice(0, CELL), slice(2 * CELL, 3 * CELL)):
            part = padded[number][at + side.start:at + side.stop]
            np.maximum(part, found[side], out=part)
    for (number, at), found in zip(place, labels):
        padded[number][at + CELL:at + 2 * CELL] = found[middle]
    result = []
    for text, found in zip(texts, padded):
        found = found[CELL:CELL + len(text)]
        cuts = np.flatnonzero(np.diff(found, prepend=0, append=0)) if found.any() else np.zeros(0, int)
        result.append([(KINDS[found[a] - 1], int(a), int(b)) for a, b in zip(cuts[:-1], cuts[1:]) if found[a]])
    return result


def find_spans(texts: list[str], tagger: Tagger) -> list[tuple[list[Span], list[Span]]]:
    """For each text the spans of the patterns, and those that the tagger adds."""
    result = []
    for text, tagged in zip(texts, tagged_spans(texts, tagger)):
        base, added = pattern_spans(text), []
        taken = [(a, b) for _, a, b in base]
        for kind, a, b in tagged:
            own = text[a:b]
            a, own = a + len(own) - len(own.lstrip(" \n,;:")), own.strip(" \n,.;:")
            b = a + len(own)
            if _ADDED[kind](own) and all(b <= c or d <= a for c, d in taken):
                added.append((kind, a, b))
        result.append((base, added))
    return result


def _written(spans: list[Span]) -> str:
    ordered = sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1]))
    return ",".join(f"{kind}:{a}:{b}" for kind, a, b in ordered)


def _in_slices(column: pa.Array, chars: int = 1 << 20):
    part, size = [], 0
    for text in column.to_pylist():
        part.append(text or "")
        size += len(part[-1])
        if size >= chars:
            yield part
            part, size = [], 0
    yield part


def private_spans(documents: DataFrame) -> DataFrame:
    """Personal data in each row of ``documents (doc_id, text)``.

    Returns ``doc_id``; ``n_email``, ``n_ip``, ``n_card`` and ``n_phone``, the spans in
    standard spelling; ``base_sha256``, a digest of those; ``spans``, all spans as
    ``kind:start:end`` in characters with exclusive ends, by kind and then by start;
    and ``n_added``, how many of them only the tagger found.  A null or empty text
    has none.
    """
    tagger = documents.sparkSession.sparkContext.broadcast(trained_tagger())

    def found(batches):
        for batch in batches:
            rows = [x for part in _in_slices(batch.column(1)) for x in find_spans(part, tagger.value)]
            counts = [pa.array([sum(s[0] == kind for s in base) for base, _ in rows], pa.int64()) for kind in KINDS]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *counts,
                 pa.array([hashlib.sha256(_written(base).encode()).hexdigest() for base, _ in rows], pa.string()),
                 pa.array([_written(base + added) for base, added in rows], pa.string()),
                 pa.array([len(added) for _, added in rows], pa.int64())],
                ["doc_id", *(f"n_{kind}" for kind in KINDS), "base_sha256", "spans", "n_added"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        found, "doc_id long, " + "".join(f"n_{kind} long, " for kind in KINDS)
        + "base_sha256 string, spans string, n_added long")


def find_private_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in the whole ``documents`` table."""
    return private_spans(read_columns(spark, tables_dir, "documents", "doc_id", "text"))


def redact(text: str, spans: list[Span]) -> str:
    """``text`` with each span replaced by its kind in brackets; of overlapping ones the first counts."""
    parts, done = [], 0
    for kind, a, b in sorted(spans, key=lambda s: (s[1], -s[2])):
        if a >= done:
            parts += [text[done:a], f"[{kind.upper()}]"]
        done = max(done, b)
    return "".join(parts) + text[done:]


def redact_documents(documents: DataFrame) -> DataFrame:
    """``documents`` with personal data in ``text`` replaced by its kind; null texts stay null."""
    tagger = documents.sparkSession.sparkContext.broadcast(trained_tagger())
    at = documents.columns.index("text")

    def cleaned(batches):
        for batch in batches:
            rows = (redact(text, base + added) for part in _in_slices(batch.column(at))
                    for text, (base, added) in zip(part, find_spans(part, tagger.value)))
            texts = pa.array([None if null else text for text, null in zip(rows, batch.column(at).is_null().to_pylist())],
                             pa.string())
            yield batch.set_column(at, "text", texts)

    fields = [StructField("text", StringType()) if f.name == "text" else f for f in documents.schema.fields]
    return documents.mapInArrow(cleaned, StructType(fields))
