"""Align the tokens of two tokenizers over a corpus.

Each text is encoded by tokenizer A (byte-level BPE) and tokenizer B (pieces with
byte fallback). Where tokens of both end at the same byte, the text is cut into
groups; an A and a B token are linked where their bytes overlap. How often a pair
of ids is linked in the whole corpus tells which A token stands for a B token.

Most groups are one token each with the same bytes. They need no pair at all: an
array maps each A id to the B id with its bytes, and tasks count such groups in a
vector as long as the vocabulary. Only the pairs of other groups are shuffled,
summed up per task first. To score the texts, the vectors and the pairs that hold
more than one in ``FREQUENT`` links go to every task, at most ``FREQUENT`` of them
whatever the corpus; the rest is joined, so no joined key is a hot one.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.staging import stored
from shelfcast.llm.token_counts import byte_alphabet

FREQUENT = 500_000
# Characters that are encoded at once, and of a long text's parts.
BLOCK, PART = 1 << 19, 1 << 16

# How a byte-level tokenizer cuts a text before merging.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Libraries know letters and digits by different versions of Unicode; up to this
# character (Latin, Greek, Cyrillic, and their marks) all of them agree.
_RARE = re.compile("[^\x00-\u052f\u2010-\u2027]")

_PAIR_LISTS = "same_a array<int>, same_n array<bigint>, pair_a array<int>, pair_b array<int>, pair_n array<bigint>"
_COUNTS = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string"


def _offsets(lengths) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]).astype(np.int64)


class TokenAligner:
    """Two tokenizers with the bytes of their tokens; ``same[a]`` is the B id with
    the bytes of A id ``a``, or -1."""

    _BETWEEN_WORDS = re.compile(r"(?<=[^\W_]) (?=[^\W_])")

    def __init__(self, a_file: str, b_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # tasks share the cores already
        import sentencepiece
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(a_file)
        self.a.encode_special_tokens = True  # their names in a text are plain text
        with open(a_file, encoding="utf-8") as file:
            model = json.load(file)["model"]
        vocabulary = model["vocab"]
        letters = byte_alphabet()
        self.quick = self._quick_encoder(vocabulary, model["merges"], letters)
        self.a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for text, token in vocabulary.items():
            self.a_bytes[token] = bytes(letters[c] for c in text) if all(c in letters for c in text) else text.encode()
        self.b = sentencepiece.SentencePieceProcessor(model_file=b_file)
        ids = range(self.b.get_piece_size())
        self.b_bytes = [
            bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in zip(ids, map(self.b.id_to_piece, ids))
        ]
        usual = {self.b_bytes[i]: i for i in reversed(ids) if not (self.b.is_byte(i) or self.b.is_control(i) or self.b.is_unknown(i))}
        self.same = np.array([usual.get(token, -1) for token in self.a_bytes], np.int64)
        self.a_length, self.b_length = (np.array([len(t) for t in side], np.int64) for side in (self.a_bytes, self.b_bytes))
        # Long texts may be cut between words if no piece of B reaches over a space.
        self.cuts = not any(b" " in token.lstrip(b" ") for token in self.b_bytes)
        self.size = max(len(self.a_bytes), len(self.b_bytes))
        self.labels = np.array([f"{i}{mark}" for mark in ",|;" for i in range(self.size)], object)

    @staticmethod
    def _quick_encoder(vocabulary: dict[str, int], merges: list, letters: dict[str, int]):
        """The same tokenizer in a faster library, or None if its ids do not follow
        the order of its merges, which that library goes by."""
        import tiktoken

        made = [vocabulary["".join(m) if isinstance(m, (list, tuple)) else m.replace(" ", "")] for m in merges]
        if made != sorted(set(made)) or made[0] < 256:
            return None
        ranks = {bytes(letters[c] for c in text): i for text, i in vocabulary.items() if all(c in letters for c in text)}
        return tiktoken.Encoding("a", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})

    def _encode_a(self, parts: list[str]) -> list[np.ndarray]:
        rare = [i for i, part in enumerate(parts) if self.quick is None or _RARE.search(part)]
        slow = iter(self.a.encode_batch_fast([" " + parts[i] for i in rare], add_special_tokens=False))
        chosen = set(rare)
        return [np.array(next(slow).ids, np.int64) if i in chosen else self.quick.encode_to_numpy(" " + part) for i, part in enumerate(parts)]

    def _parts(self, text: str) -> list[str]:
        parts, start = [], 0
        while self.cuts and len(text) - start > PART and (cut := self._BETWEEN_WORDS.search(text, start + PART)):
            parts.append(text[start : cut.start()])
            start = cut.end()
        return [*parts, text[start:]]

    def encode(self, texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids of A and B for each text, with a space before it on both sides; none
        where a tokenizer changes the text."""
        parts, owners = [], []
        for i, text in enumerate(texts):
            new = self._parts(text) if text else []
            parts += new
            owners += [i] * len(new)
        found: list[tuple[list, list]] = [([], []) for _ in texts]
        for i, a, b in zip(owners, self._encode_a(parts), self.b.encode(parts, num_threads=1)):
            found[i][0].append(a)
            found[i][1].append(b)
        out = []
        for text, sides in zip(texts, found):
            a, b = (np.concatenate([np.zeros(0, np.int64), *side]).astype(np.int64) for side in sides)
            written = (b"".join(map(names.__getitem__, ids.tolist())) for names, ids in ((self.a_bytes, a), (self.b_bytes, b)))
            raw = f" {text}".encode()
            kept = len(a) and all(side == raw for side in written)
            out.append((a, b) if kept else (a[:0], b[:0]))
        return out

    def align(self, texts: list[str | None]) -> dict[str, list | np.ndarray]:
        """Columns of counts and of pairs, one entry per text; pairs as (offsets,
        values...) of lists."""
        pairs = self.encode(texts)
        n = len(texts)
        n_a, n_b = (np.array([len(p[side]) for p in pairs], np.int64) for side in (0, 1))
        a, b = (np.concatenate([np.zeros(0, np.int64), *(p[side] for p in pairs)]) for side in (0, 1))
        a_end, b_end = np.cumsum(self.a_length[a]), np.cumsum(self.b_length[b])
        edges = np.sort(np.concatenate([a_end, b_end]), kind="stable")  # merges two sorted runs
        edges = edges[np.diff(edges, append=-1) != 0]
        # Every stretch between two edges is one link: one A and one B token cover it.
        link_a, link_b = np.searchsorted(a_end, edges), np.searchsorted(b_end, edges)
        a_closes, b_closes = np.isin(a_end, b_end, assume_unique=True), np.isin(b_end, a_end, assume_unique=True)
        a_group, b_group = np.cumsum(a_closes) - a_closes, np.cumsum(b_closes) - b_closes
        groups = int(a_closes.sum())
        a_size, b_size = np.bincount(a_group, minlength=groups), np.bincount(b_group, minlength=groups)
        text_of_a = np.repeat(np.arange(n), n_a)
        link_text, link_group = text_of_a[link_a], a_group[link_a]
        ids_a, ids_b = a[link_a], b[link_b]
        same = (a_size[link_group] == 1) & (b_size[link_group] == 1) & (self.same[ids_a] == ids_b)
        # The groups as text: A ids, a bar, B ids, a semicolon.
        labels = np.empty(len(a) + len(b), np.int64)
        before = np.cumsum(b_size) - b_size
        labels[np.arange(len(a)) + before[a_group]] = a + self.size * a_closes
        labels[np.arange(len(b)) + np.cumsum(a_size)[b_group]] = b + 2 * self.size * b_closes
        written, starts = self.labels[labels].tolist(), _offsets(n_a + n_b).tolist()
        digests = [
            hashlib.sha256("".join(written[i:j])[:-1].encode()).hexdigest() if j > i else "" for i, j in zip(starts, starts[1:])
        ]
        keys, same_n = np.unique(link_text[same] * self.size + ids_a[same], return_counts=True)
        other = (link_text[~same] * self.size + ids_a[~same]) * self.size + ids_b[~same]
        other_keys, pair_n = np.unique(other, return_counts=True)
        return {
            "n_a": n_a, "n_b": n_b,
            "n_groups": np.bincount(text_of_a[a_closes], minlength=n), "n_links": np.bincount(link_text, minlength=n),
            "groups": digests,
            "same": (_offsets(np.bincount(keys // self.size, minlength=n)), keys % self.size, same_n),
            "pair": (
                _offsets(np.bincount(other_keys // self.size**2, minlength=n)),
                other_keys // self.size % self.size, other_keys % self.size, pair_n,
            ),
        }


@lru_cache(maxsize=2)
def _aligner(a_file: str, b_file: str) -> TokenAligner:
    return TokenAligner(a_file, b_file)


def _lists(offsets: np.ndarray, values: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, kind))


def _blocks(texts: pa.Array | pa.ChunkedArray, size: int) -> Iterator[tuple[int, int]]:
    """Runs of rows with about ``size`` characters each."""
    start = total = 0
    for i, length in enumerate(pc.utf8_length(texts).to_pylist()):
        total += length or 0
        if total >= size:
            yield start, i + 1
            start, total = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def _table(row, ids, columns: dict) -> pa.RecordBatch:
    same_at, same_a, same_n = columns["same"]
    pair_at, pair_a, pair_b, pair_n = columns["pair"]
    arrays = {
        "row": row, "id": ids,
        **{c: pa.array(columns[c], pa.int64()) for c in ("n_a", "n_b", "n_groups", "n_links")},
        "groups": pa.array(columns["groups"], pa.string()),
        "same_a": _lists(same_at, same_a, pa.int32()), "same_n": _lists(same_at, same_n, pa.int64()),
        "pair_a": _lists(pair_at, pair_a, pa.int32()), "pair_b": _lists(pair_at, pair_b, pa.int32()),
        "pair_n": _lists(pair_at, pair_n, pa.int64()),
    }
    return pa.RecordBatch.from_arrays(list(arrays.values()), names=list(arrays))


def _align_task(a_file: str, b_file: str):
    """One row per text; and, without row number, the sums of each block's pairs
    and at the end the task's vector of one-to-one groups."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(a_file, b_file)
        vector, id_type = np.zeros(aligner.size, np.int64), None
        none = np.zeros(0, np.int64)

        def sums(same, pair) -> pa.RecordBatch:
            zero = dict.fromkeys(("n_a", "n_b", "n_groups", "n_links", "groups"), [None])
            lists = {"same": ([0, len(same[0])], *same), "pair": ([0, len(pair[0])], *pair)}
            return _table(pa.nulls(1, pa.int64()), pa.nulls(1, id_type), zero | lists)

        for batch in batches:
            id_type = batch["id"].type
            for start, stop in _blocks(batch["text"], BLOCK):
                rows = batch.slice(start, stop - start)
                found = aligner.align(rows["text"].to_pylist())
                yield _table(rows["row"], rows["id"], found)
                _, ids, counts = found["same"]
                np.add.at(vector, ids, counts)
                _, pair_a, pair_b, pair_n = found["pair"]
                keys, at = np.unique(pair_a * aligner.size + pair_b, return_inverse=True)
                totals = np.zeros(len(keys), np.int64)
                np.add.at(totals, at, pair_n)
                yield sums((none, none), (keys // aligner.size, keys % aligner.size, totals))
        if id_type is not None:
            ids = np.flatnonzero(vector)
            yield sums((ids, vector[ids]), (none, none, none))

    return run


def _pair_counts(aligned: DataFrame, same: DataFrame) -> DataFrame:
    """Links of each pair of ids in the corpus: (a, b, links)."""
    totals = aligned.where("row is null")
    one_to_one = totals.select(F.inline(F.arrays_zip("same_a", "same_n"))).groupBy(F.col("same_a").alias("a")).agg(F.sum("same_n").alias("n"))
    others = totals.select(F.inline(F.arrays_zip("pair_a", "pair_b", "pair_n"))).toDF("a", "b", "n")
    one_to_one = one_to_one.join(F.broadcast(same), "a").select("a", "b", "n")
    return others.union(one_to_one).groupBy("a", "b").agg(F.sum("n").alias("links"))


def _score_task(shared, size: int):
    """Sum up what vectors and frequent pairs tell about each text; the pairs that
    are left go on as lists."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        same, same_links, best, keys, links = shared.value
        for batch in batches:
            n_best, count_sum = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)

            def add(owner, b, n, counts, n_best=n_best, count_sum=count_sum):
                np.add.at(n_best, owner, n * (counts == best[b]))
                np.add.at(count_sum, owner, n * counts)

            def flat(name, batch=batch):
                return batch[name].flatten().to_numpy(zero_copy_only=False).astype(np.int64)

            def owners(name, batch=batch):
                return np.repeat(np.arange(len(batch)), pc.list_value_length(batch[name]).to_numpy(zero_copy_only=False))

            a = flat("same_a")
            add(owners("same_a"), same[a], flat("same_n"), same_links[a])
            a, b, n, owner = flat("pair_a"), flat("pair_b"), flat("pair_n"), owners("pair_a")
            key = a * size + b
            at = np.minimum(np.searchsorted(keys, key), max(len(keys) - 1, 0))
            known = keys[at] == key if len(keys) else np.zeros(len(key), bool)
            add(owner[known], b[known], n[known], links[at[known]])
            rest = _offsets(np.bincount(owner[~known], minlength=len(batch)))
            kept = [batch[c] for c in ("row", "id", "n_a", "n_b", "n_groups", "n_links", "groups")]
            lists = [_lists(rest, v[~known], t) for v, t in ((a, pa.int32()), (b, pa.int32()), (n, pa.int64()))]
            names = ["row", "id", "n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum", "pair_a", "pair_b", "pair_n"]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(n_best), pa.array(count_sum), *lists], names=names)

    return run


def align_tokens(documents: DataFrame, a_file: str, b_file: str, frequent: int = FREQUENT) -> tuple[DataFrame, DataFrame]:
    """Align every text of ``documents`` (doc_id, text) between two tokenizers.

    Returns two tables. Texts: doc_id, n_a, n_b (tokens), n_groups, n_links, groups
    (digest of the groups' ids), n_best (links whose pair is the most linked one of
    its B id, ties included) and count_sum (corpus-wide links of the pairs, summed
    over the text's links). Pairs: a, b, links.

    Null and empty texts, and those that a tokenizer changes, have no tokens: zeros
    and an empty digest. Repeated rows and ids are texts of their own. Long texts are
    encoded in parts, cut where neither tokenizer's tokens reach across. Other
    columns are not read. Both files must be readable by every executor.
    """
    spark = documents.sparkSession
    texts = documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").alias("id"), "text")
    id_type = texts.schema["id"].dataType.simpleString()
    schema = f"row bigint, id {id_type}, {_COUNTS}, {_PAIR_LISTS}"
    aligned = stored(texts.mapInArrow(_align_task(a_file, b_file), schema), "token-alignment")
    aligner = TokenAligner(a_file, b_file)
    known = [(a, b) for a, b in enumerate(aligner.same.tolist()) if b >= 0]
    same = spark.createDataFrame(known, "a int, b int")
    pairs = stored(_pair_counts(aligned, same), "token-pairs")

    # Vocabulary-length vectors, and at most ``frequent`` pairs, for every task.
    size = aligner.size
    same_links, best = np.zeros(size, np.int64), np.zeros(size, np.int64)
    padded = np.full(size, -1, np.int64)
    padded[: len(aligner.same)] = aligner.same
    for row in pairs.join(F.broadcast(same), ["a", "b"]).select("a", "links").toLocalIterator():
        same_links[row["a"]] = row["links"]
    for row in pairs.groupBy("b").agg(F.max("links").alias("links")).toLocalIterator():
        best[row["b"]] = row["links"]
    total = pairs.agg(F.sum("links")).first()[0] or 0
    often = F.col("links") > total // frequent
    table = pairs.where(often).select((F.col("a").cast("long") * size + F.col("b")).alias("key"), "links").toArrow().sort_by("key")
    shared = spark.sparkContext.broadcast(
        (padded, same_links, best, *(table[c].to_numpy().astype(np.int64) for c in ("key", "links")))
    )
    scored = aligned.where("row is not null").mapInArrow(
        _score_task(shared, size),
        f"row bigint, id {id_type}, {_COUNTS}, n_best bigint, count_sum bigint, pair_a array<int>, pair_b array<int>, pair_n array<bigint>",
    )
    scored = stored(scored, "token-scores")
    best_of = pairs.groupBy("b").agg(F.max("links").alias("best"))
    rare = scored.select("row", F.inline(F.arrays_zip("pair_a", "pair_b", "pair_n"))).toDF("row", "a", "b", "n")
    rare = rare.join(pairs.where(~often).join(F.broadcast(best_of), "b"), ["a", "b"]).groupBy("row").agg(
        F.sum(F.when(F.col("links") == F.col("best"), F.col("n")).otherwise(0)).alias("more_best"),
        F.sum(F.col("n") * F.col("links")).alias("more_sum"),
    )
    result = scored.join(rare, "row", "left").select(
        F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "groups",
        (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more_sum", F.lit(0))).alias("count_sum"),
    )
    return result, pairs


def document_alignment(
    spark: SparkSession, source_dir: str, a_file: str | None = None, b_file: str | None = None
) -> DataFrame:
    """Token alignment of every document, between byte_bpe_50k.json and
    piece_bpe_32k.model in the folder TOKENIZER_DIR unless other files are given."""
    folder = os.environ.get("TOKENIZER_DIR", "")
    documents = spark.read.parquet(f"{source_dir}/documents.parquet")
    texts, _ = align_tokens(documents, a_file or f"{folder}/byte_bpe_50k.json", b_file or f"{folder}/piece_bpe_32k.model")
    return texts.withColumnRenamed("groups", "groups_sha256")
