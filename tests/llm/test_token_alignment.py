"""Token alignment against plain loops over all pairs of tokens."""

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from shelfcast.llm import token_alignment
from shelfcast.llm.token_counts import byte_alphabet

# Made-up parts of texts: words, scripts, white space, special tokens by name, and
# characters that stand for a space or a byte in the second tokenizer.
PARTS = ["the", " ", " model", "s", "123", "\n", "  ", "é", "中文", "\U0001f600", "aaaa", "!", "<|endoftext|>", "<s>", "<0x41>", "Word ", "'s"]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    made = ["".join(rng.choices(PARTS, k=rng.randint(1, 40))) for _ in range(150)]
    return [None, "", " ", "▁x", "the the", *made, *made[:5]]


class _Sides:
    """Tokens of a text on both sides, as (id, first byte, last byte)."""

    def __init__(self, files):
        self.a = Tokenizer.from_file(files[0])
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=files[1])

    def _a_bytes(self, token):
        letters = byte_alphabet()
        return bytes(letters[c] for c in self.a.id_to_token(token))

    def _b_bytes(self, token):
        piece = self.b.id_to_piece(token)
        return bytes([int(piece[3:5], 16)]) if self.b.is_byte(token) else piece.replace("▁", " ").encode()

    def __call__(self, text):
        """None on either side if the text is empty or one of them changes it."""
        if not text:
            return [], []
        out = []
        for ids, raw in ((self.a.encode(f" {text}", add_special_tokens=False).ids, self._a_bytes), (self.b.encode(text), self._b_bytes)):
            at, side = 0, []
            for token in ids:
                side.append((token, at, at + len(raw(token))))
                at = side[-1][2]
            if b"".join(map(raw, ids)) != f" {text}".encode():
                return [], []
            out.append(side)
        return out


def _expected(files, texts):
    sides = list(map(_Sides(files), texts))
    links = [[(a, b) for a, s, e in left for b, t, f in right if s < f and t < e] for left, right in sides]
    counts = Counter(pair for found in links for pair in found)
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    rows = []
    for (left, right), found in zip(sides, links):
        ends = sorted({e for *_, e in left} & {e for *_, e in right})
        groups = [
            ",".join(str(i) for i, s, e in left if start <= s and e <= end) + "|" + ",".join(str(i) for i, s, e in right if start <= s and e <= end)
            for start, end in zip([0, *ends], ends)
        ]
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        n_best = sum(counts[pair] == best[pair[1]] for pair in found)
        rows.append((len(left), len(right), len(groups), len(found), digest, n_best, sum(counts[pair] for pair in found)))
    return rows, counts


@pytest.mark.parametrize("frequent", [1, 300, token_alignment.FREQUENT])
def test_alignment_equals_plain_loops(spark, files, texts, frequent):
    rows = [(i // 2, text, "x", 1) for i, text in enumerate(texts)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, id string, row int").repartition(3)
    found, pairs = token_alignment.align_tokens(frame, *files, frequent=frequent)
    expected, counts = _expected(files, texts)
    assert sorted(map(tuple, found.collect())) == sorted((i // 2, *row) for i, row in enumerate(expected))
    assert {(r.a, r.b): r.links for r in pairs.collect()} == counts
    assert sum(row[0] == 0 for row in expected) >= 3


def test_long_texts_are_encoded_in_parts(files, monkeypatch):
    monkeypatch.setattr(token_alignment, "PART", 40)
    aligner = token_alignment.TokenAligner(*files)
    text = "Made up words, 12 of them; été\n\n  and  more. " * 20
    assert len(aligner._parts(text)) > 5
    (a, b), = aligner.encode([text])
    left, right = _Sides(files)(text)
    assert a.tolist() == [i for i, *_ in left] and b.tolist() == [i for i, *_ in right]


def test_both_libraries_encode_alike(files, texts):
    """Every character that the faster library is trusted with, in all positions."""
    aligner = token_alignment.TokenAligner(*files)
    characters = [chr(i) for i in range(0x2028) if not token_alignment._RARE.search(chr(i))]
    made = [f"a{c}1{c}!{c} {c}{c}\n{c}'s" for c in characters] + [t for t in texts if t and not token_alignment._RARE.search(t)]
    assert aligner.quick is not None and len(characters) > 1300
    slow = aligner.a.encode_batch([" " + t for t in made], add_special_tokens=False)
    assert [a.tolist() for a in aligner._encode_a(made)] == [e.ids for e in slow]


def test_empty_table(spark, files):
    found, pairs = token_alignment.align_tokens(spark.createDataFrame([], "doc_id long, text string"), *files)
    assert found.count() == 0 and pairs.count() == 0
