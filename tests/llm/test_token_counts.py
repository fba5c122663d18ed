"""Token counts by transducers against the tokenizer library itself."""

import os
import random

import numpy as np
import pytest

from shelfcast.llm import token_counts

# Made-up texts around every rule of the splitter: suffixes after an apostrophe,
# runs of white space, special tokens, long runs and several scripts.
PARTS = ["a", " ", "'", "s", "re", "l", "ll", "1", "\n", "\t", "!", "é", "中", "  ", "ve", "t", "\U0001f600", "====", "<|endoftext|>", " "]
ODD = [None, "", " ", "\n\n", "don't I'll 'tis 'reX 'r", "x  ", "<|endoftext|><|endoftext|> ", "=" * 5000, "a" * 3001, "\0", "no" * 2000]


@pytest.fixture(scope="module")
def tokenizer_file():
    return f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    return ODD + ["".join(rng.choices(PARTS, k=rng.randint(1, 60))) for _ in range(3000)]


def _library_counts(path, texts):
    from tokenizers import Tokenizer

    encoded = Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)
    return [len(e.ids) for e in encoded]


def test_counts_equal_the_library(tokenizer_file, texts):
    assert token_counts.TokenCounter(tokenizer_file).count(texts).tolist() == _library_counts(tokenizer_file, texts)


def test_counts_do_not_depend_on_blocks_or_kept_states(tokenizer_file, texts, monkeypatch):
    monkeypatch.setattr(token_counts, "BLOCK", 50)
    monkeypatch.setattr(token_counts, "CHUNK", 7)
    monkeypatch.setattr(token_counts, "MAX_STATES", 100)
    long_text = " ".join(t for t in texts if t)
    counter = token_counts.TokenCounter(tokenizer_file)
    assert counter.count([*texts[:500], long_text]).tolist() == _library_counts(tokenizer_file, [*texts[:500], long_text])


def test_scan_gives_the_states_of_a_plain_run():
    kinds = np.random.default_rng(2).integers(0, token_counts.UNKNOWN, (5, 40)).astype(np.uint8)
    state, expected = token_counts.START, []
    for chunk in kinds.T:
        expected.append(state)
        for kind in chunk:
            state = token_counts._piece_step(state, kind)[0]
    assert token_counts.entry_states(kinds).tolist() == expected


def test_documents_with_odd_rows(spark, tmp_path, tokenizer_file, texts):
    """Repeated and null ids, and columns with the names of the result."""
    rows = [(i // 2 or None, text, 7) for i, text in enumerate(texts[:200])]
    spark.createDataFrame(rows, "doc_id long, text string, n_tokens int").write.parquet(f"{tmp_path}/documents.parquet")
    found = token_counts.document_tokens(spark, str(tmp_path), tokenizer_file, limit=10).collect()
    expected = [
        (i, len((text or "").encode()), n, n > 10)
        for (i, text, _), n in zip(rows, _library_counts(tokenizer_file, texts[:200]))
    ]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))


def test_empty_table(spark, tmp_path, tokenizer_file):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert token_counts.document_tokens(spark, str(tmp_path), tokenizer_file).count() == 0


def test_other_kinds_of_tokenizers_are_refused(tokenizer_file):
    with pytest.raises(ValueError):
        token_counts.TokenCounter(tokenizer_file.replace("byte_bpe_50k", "word_bpe_49k"))
