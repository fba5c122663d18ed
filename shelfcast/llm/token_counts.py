"""Count the tokens of texts by finite-state transducers compiled from a tokenizer.

A byte-level BPE tokenizer cuts a text into pieces (words, numbers, runs of other
characters) and merges the bytes of each piece by rank. Both steps become
deterministic transducers whose transitions say how the number of tokens changes,
so counting needs table look-ups only and no token is ever built:

- The piece transducer reads classes of characters and has a dozen states. A text
  is cut into chunks of equal length. Each chunk gives a map from every state at
  its start to the state at its end; a parallel prefix scan composes the maps and
  so finds the state in which each chunk really starts.
- The merge transducer reads the bytes of a piece. Its state holds the last token
  of every prefix that a longer token could still reach back to. States are
  compiled when a text first needs them, and kept.

All chunks, then all pieces, of a batch advance together, one column per step.
"""

from __future__ import annotations

import json
import math
import os
import re
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Characters that one pass handles, and the length of a chunk.
BLOCK, CHUNK = 1 << 21, 512
# Compiled merge states that a worker keeps (1 kB each) before it starts afresh.
MAX_STATES = 120_000

# Classes of characters. The letters of 's 't 'm 'd 're 've 'll have their own.
SPACE, BLANK, LETTER, NUMBER, OTHER, QUOTE, STMD, RV, L, E, END, UNKNOWN = range(12)
# States: what the current piece is so far. *_RUN is white space of two or more.
START, WORD, DIGITS, SIGNS, QUOTED, QUOTED_RV, QUOTED_L, SUFFIX, ONE_SPACE, SPACE_RUN, ONE_BLANK, BLANK_RUN = range(12)
# What a transition tells: a piece starts at this character, or one before it.
HERE, BEFORE = 1, 2

_FIRST = {SPACE: ONE_SPACE, BLANK: ONE_BLANK, NUMBER: DIGITS, OTHER: SIGNS, QUOTE: QUOTED, END: START}
_LETTERS = (LETTER, STMD, RV, L, E)


def _piece_step(state: int, kind: int) -> tuple[int, int]:
    """The next state, and where pieces start."""
    fresh = _FIRST.get(kind, WORD)
    blank = kind in (SPACE, BLANK)
    if kind == END:
        return START, HERE | (BEFORE if state in (QUOTED_RV, QUOTED_L) else 0)
    if state in (ONE_SPACE, SPACE_RUN, ONE_BLANK, BLANK_RUN):
        if blank:
            return (SPACE_RUN if kind == SPACE else BLANK_RUN), 0
        if state in (ONE_SPACE, SPACE_RUN):  # the last space joins what follows
            return (SIGNS if kind == QUOTE else fresh), (BEFORE if state == SPACE_RUN else 0)
        return fresh, HERE | (BEFORE if state == BLANK_RUN else 0)
    if state == QUOTED:
        if kind == STMD:
            return SUFFIX, 0
        if kind in (RV, L):
            return (QUOTED_RV if kind == RV else QUOTED_L), 0
    if (state, kind) in ((QUOTED_RV, E), (QUOTED_L, L)):
        return SUFFIX, 0
    if state in (QUOTED_RV, QUOTED_L):  # no suffix: the letter starts a word
        return fresh, BEFORE | (0 if kind in _LETTERS else HERE)
    goes_on = {WORD: _LETTERS, DIGITS: (NUMBER,), SIGNS: (OTHER, QUOTE), QUOTED: (OTHER, QUOTE)}.get(state, ())
    return (SIGNS if state == QUOTED else state, 0) if kind in goes_on else (fresh, HERE)


_STEPS = [[_piece_step(state, kind) for kind in range(UNKNOWN)] for state in range(12)]
_NEXT = np.array([[step[0] for step in row] for row in _STEPS], np.uint8).ravel()
_CUTS = np.array([[step[1] for step in row] for row in _STEPS], np.uint8).ravel()


def entry_states(kinds: np.ndarray) -> np.ndarray:
    """State at the start of each chunk; ``kinds`` has a row per character of a
    chunk and a column per chunk."""
    n = kinds.shape[1]
    maps = np.repeat(np.arange(12, dtype=np.uint8)[:, None], n, axis=1)
    for row in kinds:
        maps = _NEXT.take(maps * np.uint8(UNKNOWN) + row)
    reach = 1
    while reach < n:  # after each turn a map covers twice as many chunks
        maps[:, reach:] = np.take_along_axis(maps[:, reach:], maps[:, :-reach].astype(np.intp), axis=0)
        reach *= 2
    return np.concatenate([[START], maps[START, :-1]]).astype(np.uint8)


def piece_starts(kinds: np.ndarray) -> np.ndarray:
    """Places where pieces start, of a text given by the classes of its characters."""
    n = len(kinds)
    chunks = max(1, math.ceil(n / CHUNK))
    padded = np.full(chunks * CHUNK, END, np.uint8)
    padded[:n] = kinds
    columns = np.ascontiguousarray(padded.reshape(chunks, CHUNK).T)
    state, cuts = entry_states(columns), np.empty_like(columns)
    for row, out in zip(columns, cuts):
        at = state * np.uint8(UNKNOWN) + row
        _CUTS.take(at, out=out)
        state = _NEXT.take(at)
    cuts = cuts.T.ravel()
    starts = (cuts & HERE).astype(bool)
    starts[:-1] |= (cuts[1:] & BEFORE).astype(bool)
    starts[0] = True
    return np.flatnonzero(starts[:n])


def byte_alphabet() -> dict[str, int]:
    """The characters that stand for bytes in a byte-level vocabulary: printable
    bytes for themselves, the others numbered from 256."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(hidden)}


class MergeTransducer:
    """Maps the bytes of a piece to its number of tokens."""

    SHIFT = 9  # a transition is the next state and, in its low bits, the change of the count

    def __init__(self, vocabulary: dict[str, int], merges: list):
        letters = byte_alphabet()
        pairs = [m if isinstance(m, (list, tuple)) else m.split(" ") for m in merges]
        self.rank = {(vocabulary[a], vocabulary[b]): i for i, (a, b) in enumerate(pairs)}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for i, (a, b) in enumerate(pairs):
            self.parts.setdefault(vocabulary[a + b], (i, vocabulary[a], vocabulary[b]))
        self.child: dict[int, int] = {}  # prefix of tokens and next byte: longer prefix
        self.token: list[int | None] = [None]
        made = set(self.parts)
        for text, token in vocabulary.items():
            if token not in made and len(text) > 1 or not all(c in letters for c in text):
                continue  # never the result of a merge
            node = 0
            for c in text:
                key = node << 8 | letters[c]
                node = self.child.setdefault(key, len(self.token))
                if node == len(self.token):
                    self.token.append(None)
            self.token[node] = token
        self.below = self._few_below()
        longest = max(map(len, vocabulary))
        if longest >= 1 << (self.SHIFT - 1):
            raise ValueError(f"a token of {longest} bytes is too long for the transition table")
        self.fits: dict[tuple[int, int], bool] = {}
        self.clear()

    def _few_below(self, few: int = 8) -> dict[int, list[int]]:
        """For prefixes that go on to at most ``few`` tokens: those tokens."""
        below: dict[int, list[int]] = {}
        for key, node in reversed(self.child.items()):  # longer prefixes come later
            longer = below.setdefault(node, [])
            token = self.token[node]
            parent = below.setdefault(key >> 8, [])
            parent += longer[: few + 1 - len(parent)]
            if token is not None and len(parent) <= few:
                parent.append(token)
        return {node: tokens for node, tokens in below.items() if len(tokens) <= few}

    def _can_grow(self, node: int, before: int | None) -> bool:
        """Whether a token longer than ``node`` may follow ``before``."""
        tokens = self.below.get(node)
        return tokens is None or any(before is None or self.can_follow(before, token) for token in tokens)

    def clear(self) -> None:
        # A state lists (prefix node, token before it, tokens up to there less
        # tokens up to here) for every place where a longer token may start.
        start = ((0, None, 0),)
        self.states, self.number = [start], {start: 0}
        self.table = np.full((1024, 256), -1, np.int32)

    def can_follow(self, left: int, right: int) -> bool:
        """Whether merging leaves this pair of tokens as it is: at no time may the
        parts beside their border merge before either is merged away from it."""
        known = self.fits.get((left, right))
        if known is not None:
            return known
        a, b, until_a, until_b, answer = left, right, math.inf, math.inf, True
        while answer:
            rank = self.rank.get((a, b), math.inf)
            answer = not (rank < until_a and rank <= until_b)
            made_a, made_b = self.parts.get(a, (-1,))[0], self.parts.get(b, (-1,))[0]
            if made_a < 0 and made_b < 0:
                break
            if made_a > made_b:
                until_a, a = made_a, self.parts[a][2]
            else:
                until_b, b = made_b, self.parts[b][1]
        self.fits[left, right] = answer
        return answer

    def compile(self, state: int, byte: int) -> None:
        """Add the transition of ``state`` on ``byte``."""
        open_places, last, change = [], None, 0
        for node, before, tokens in self.states[state]:
            longer = self.child.get(node << 8 | byte)
            if longer is None:
                continue
            if self._can_grow(longer, before):
                open_places.append((longer, before, tokens))
            token = self.token[longer]
            if last is None and token is not None and (before is None or self.can_follow(before, token)):
                last, change = token, tokens + 1
        target = (*((node, before, tokens - change) for node, before, tokens in open_places), (0, last, 0))
        number = self.number.get(target)
        if number is None:
            number = self.number[target] = len(self.states)
            self.states.append(target)
            if number == len(self.table):
                self.table = np.concatenate([self.table, np.full_like(self.table[: max(1024, number // 4)], -1)])
        self.table[state, byte] = number << self.SHIFT | (change + (1 << (self.SHIFT - 1)))

    def count(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Number of tokens of each piece ``data[start : start + length]``."""
        if len(self.states) > MAX_STATES:
            self.clear()
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = starts[order], lengths[order]
        alive = len(lengths) - np.cumsum(np.bincount(lengths))
        state, total = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
        for step, n in enumerate(alive[:-1].tolist()):
            at = state[:n] << 8 | data[starts[:n] + step]
            moves = self.table.ravel().take(at)
            if (moves < 0).any():
                for key in np.unique(at[moves < 0]).tolist():
                    self.compile(key >> 8, key & 255)
                moves = self.table.ravel().take(at)
            state[:n] = moves >> self.SHIFT
            total[:n] += moves & ((1 << self.SHIFT) - 1)
        out = np.empty(len(starts), np.int64)
        out[order] = total - lengths * (1 << (self.SHIFT - 1))
        return out


class TokenCounter:
    """Token counts as a byte-level BPE tokenizer file gives them, with special
    tokens in a text counted as one each and none added around it."""

    _SAFE_CUT = re.compile(r"\w[ \n\t]")

    def __init__(self, path: str):
        from tokenizers import pre_tokenizers

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, pieces = spec["model"], spec.get("pre_tokenizer") or {}
        plain = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
        special = spec.get("added_tokens") or []
        if (
            model["type"] != "BPE" or spec.get("normalizer") or model.get("ignore_merges")
            or any(pieces.get(k) != v for k, v in plain.items())
            or any(t[k] for t in special for k in ("single_word", "lstrip", "rstrip"))
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        self.merges = MergeTransducer(model["vocab"], model["merges"])
        names = sorted((t["content"] for t in special), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, names))) if names else None
        self.splitter = pre_tokenizers.ByteLevel(add_prefix_space=False)
        self.kinds = np.full(0x110000, UNKNOWN, np.uint8)
        for letters, kind in ((" ", SPACE), ("'", QUOTE), ("stmd", STMD), ("rv", RV), ("l", L), ("e", E)):
            self.kinds[[ord(c) for c in letters]] = kind

    def _classify(self, points: np.ndarray) -> None:
        """Learn the class of new characters from how the tokenizer itself cuts
        them beside a letter, a digit and a line break."""
        for point in points.tolist():
            ends = {end for _, (_, end) in self.splitter.pre_tokenize_str(f"x{chr(point)}1{chr(point)}\n\n")}
            self.kinds[point] = LETTER if 1 not in ends else NUMBER if 2 not in ends else BLANK if 4 not in ends else OTHER

    def _count_block(self, texts: list[str]) -> np.ndarray:
        joined = "\n".join([*texts, ""])
        points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        kinds = self.kinds[points]
        if (kinds == UNKNOWN).any():
            self._classify(np.unique(points[kinds == UNKNOWN]))
            kinds = self.kinds[points]
        ends = np.cumsum([len(t) + 1 for t in texts]) - 1
        kinds[ends] = END
        starts = piece_starts(kinds)
        owner = np.searchsorted(ends, starts)
        data = np.frombuffer(joined.encode(), np.uint8)
        if len(data) > len(points):
            width = 1 + (points >= 0x80) + (points >= 0x800).astype(np.int64) + (points >= 0x10000)
            places = np.concatenate([[0], np.cumsum(width)])
        else:
            places = np.arange(len(points) + 1)
        lengths = np.diff(places[np.append(starts, len(points))])
        real = kinds[starts] != END
        tokens = self.merges.count(data, places[starts[real]], lengths[real])
        return np.bincount(owner[real], tokens, len(texts)).astype(np.int64)

    def _parts(self, text: str) -> list[str]:
        """``text`` cut where a piece starts whatever stands around it."""
        parts, start = [], 0
        while len(text) - start > BLOCK and (cut := self._SAFE_CUT.search(text, start + BLOCK)):
            parts.append(text[start : cut.start() + 1])
            start = cut.start() + 1
        return [*parts, text[start:]]

    def count(self, texts: list[str | None]) -> np.ndarray:
        """Number of tokens of each text; null and empty texts have none."""
        totals = np.zeros(len(texts), np.int64)
        block, owners, size = [], [], 0
        for i, text in enumerate(texts):
            pieces = self.special.split(text) if text and self.special else [text or ""]
            totals[i] += len(pieces) - 1
            for part in (p for piece in pieces for p in self._parts(piece) if p):
                block.append(part)
                owners.append(i)
                size += len(part)
                if size >= BLOCK:
                    np.add.at(totals, owners, self._count_block(block))
                    block, owners, size = [], [], 0
        if block:
            np.add.at(totals, owners, self._count_block(block))
        return totals


@lru_cache(maxsize=2)
def _counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def token_count(text: Column, tokenizer_file: str) -> Column:
    """Number of tokens of ``text`` under the byte-level BPE tokenizer in
    ``tokenizer_file``, a path that every executor can open.

    Whole texts are counted, whatever their length; null and empty texts have no
    tokens. Memory grows with the longest text only where that has no white space.
    """

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        return pd.Series(_counter(tokenizer_file).count([t if isinstance(t, str) else None for t in texts]))

    return count(text)


def document_tokens(spark: SparkSession, source_dir: str, tokenizer_file: str | None = None, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it passes ``limit`` tokens.
    The tokenizer defaults to byte_bpe_50k.json in the folder TOKENIZER_DIR."""
    path = tokenizer_file or f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    documents = spark.read.parquet(f"{source_dir}/documents.parquet")
    return documents.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(F.col("text"), path).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)
