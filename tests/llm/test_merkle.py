"""The Merkle manifest against a plain recursive tree on small made-up rows."""

import hashlib
import zlib
from collections import defaultdict

import pytest

from shelfcast.llm import merkle

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _leaf(row, text):
    fields = [row[0], row[3], row[2], row[4], text]
    return _sha("".join("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def _tree(leaves):
    """Root and per-leaf steps (left siblings, right siblings) from the leaf up."""
    steps, level = [[] for _ in leaves], [(digest, [i]) for i, digest in enumerate(leaves)]
    while len(level) > 1:
        above = []
        for i in range(0, len(level), 3):
            run = level[i : i + 3]
            for at, (_, members) in enumerate(run):
                for m in members:
                    steps[m].append(([d for d, _ in run[:at]], [d for d, _ in run[at + 1 :]]))
            above.append((_sha("".join(d for d, _ in run)), [m for _, ms in run for m in ms]))
        level = above
    return level[0][0], steps


def _expected(rows):
    """(doc_id, leaf, subroot, root, proof, folded root) of every row."""
    by_source = defaultdict(list)
    for row in rows:
        by_source[row[3]].append(row)
    sources = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for s in sources:
        by_source[s].sort(key=lambda r: (r[0] is not None, r[0] or 0, _leaf(r, r[1])))
        trees[s] = _tree([_leaf(r, r[1]) for r in by_source[s]])
    root, upper = _tree([trees[s][0] for s in sources])
    out = []
    for i, s in enumerate(sources):
        for row, steps in zip(by_source[s], trees[s][1]):
            path = steps + upper[i]
            text = row[1]
            if text is not None and row[0] is not None and zlib.crc32(str(row[0]).encode()) % 2 == 0:
                text = text.replace("\n", "")
            folded = _leaf(row, text)
            for left, right in path:
                folded = _sha("".join([*left, folded, *right]))
            proof = _sha("".join(d for left, right in path for d in [*left, *right]))
            out.append((row[0], _leaf(row, row[1]), trees[s][0], root, proof, folded))
    return out


def _rows(n, sources):
    return [(i * 7 % 1009, f"made up\ntext {i}" if i % 3 else f"line {i}", "en" if i % 5 else None, sources[i % len(sources)], i) for i in range(n)]


@pytest.mark.parametrize(
    "rows",
    [
        _rows(90, [None, "a", "b", "a", "ж", "", "a"]),
        _rows(1, ["a"]),
        _rows(4, [None]),
        # Repeated rows, repeated ids, null ids and null or empty texts.
        _rows(6, ["a"]) * 3 + [(3, None, None, "a", None), (3, "", None, "a", 0), (None, "x\ny", None, "b", 3), (None, "x\ny", None, "b", 3)],
    ],
    ids=["sources", "one", "null source", "odd"],
)
@pytest.mark.parametrize("levels", [1, 2, 6])
def test_manifest_equals_a_plain_tree(spark, tmp_path, monkeypatch, rows, levels):
    monkeypatch.setattr(merkle, "SEGMENT_LEVELS", levels)
    frame = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' as tree", "1 as rank", "2 as path")
    frame.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    found = merkle.document_manifest(spark, str(tmp_path)).collect()
    def key(row):
        return tuple(map(str, row))

    assert sorted((tuple(r)[:6] for r in found), key=key) == sorted(_expected(rows), key=key)
    assert all(r.verified == (r.folded_root == r.root) for r in found)


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert merkle.document_manifest(spark, str(tmp_path)).count() == 0
