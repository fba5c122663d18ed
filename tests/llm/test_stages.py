"""The stages of the corpus pipeline: names of the caller's columns, families of
documents just below the threshold, and a run over small made-up tables."""

import random

import pytest

import corpus_pipeline
from shelfcast.llm import curriculum, decontamination, near_duplicates, passages

CLASHES = [
    "_id", "_start", "_place", "_source", "_bucket", "_leak", "schedule", "row", "keys", "found_id", "starts", "cut", "leak_id",
    "text_hash", "component_id", "weight", "level", "key", "before", "packed",
]


@pytest.fixture(scope="module")
def clashing(spark):
    """Made-up documents: two near copies, a passage that two share, a benchmark item,
    and columns with every name that a stage uses itself."""
    words = [f"w{i}" for i in range(400)]
    passage = " ".join(f"p{i}" for i in range(20))
    texts = {
        1: " ".join(words[:80]), 2: " ".join([*words[:79], "other"]), 3: f"{' '.join(words[100:150])} {passage}",
        4: f"{passage} {' '.join(words[200:250])}", 5: " ".join(words[300:320]), 6: None, 7: "",
    }
    rows = [(i, text, f"s{i % 2}", *(f"{name}-{i}" for name in CLASHES)) for i, text in texts.items()]
    return spark.createDataFrame(rows, ["doc_id", "text", "source", *CLASHES]).repartition(2)


@pytest.mark.parametrize("stage", ["near duplicates", "passages", "benchmark", "mix"])
def test_names_of_other_columns_are_free(spark, clashing, stage):
    benchmark = spark.createDataFrame([(1, " ".join(f"w{i}" for i in range(300, 312)))], "item_id long, text string")
    run = {
        "near duplicates": near_duplicates.keep_one_of_each,
        "passages": passages.remove_repeats,
        "benchmark": lambda docs: decontamination.drop_contaminated(docs, benchmark),
        "mix": curriculum.mix_sources,
    }[stage]
    found = run(clashing)
    assert found.columns[: len(clashing.columns)] == clashing.columns or set(clashing.columns) <= set(found.columns)
    rows = {r.doc_id: r for r in found.collect()}
    assert set(rows) == {"near duplicates": {1, 3, 4, 5, 6, 7}, "benchmark": {1, 2, 3, 4, 6, 7}}.get(stage, set(range(1, 8)))
    assert all(row[name] == f"{name}-{i}" for i, row in rows.items() for name in CLASHES)


@pytest.mark.parametrize("frequent", [2, 8])
def test_a_family_below_the_threshold(spark, frequent):
    """300 documents share a long text and have words of their own. Most pairs are 60
    to 84 % similar; only some are linked, and exactly those are found."""
    rng = random.Random(4)
    core = [f"c{i}" for i in range(60)]
    texts = {}
    for i in range(300):
        own = rng.choice([1, 2, 4, 6, 9])
        texts[i] = " ".join([*core[rng.randrange(3) :], *(f"d{i}x{k}" for k in range(own))])
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    sets = {i: {tuple(w[k : k + 4]) for k in range(len(w) - 3)} for i, t in texts.items() for w in [t.split()]}
    lowest = {i: i for i in sets}

    def root(i):
        while lowest[i] != i:
            i = lowest[i]
        return i

    unlinked = 0
    for a in sets:
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                lowest[max(root(a), root(b))] = min(root(a), root(b))
            else:
                unlinked += 1
    found = {r.doc_id: r.component_id for r in near_duplicates.group_similar(frame, frequent=frequent).collect()}
    assert found == {i: root(i) for i in sets}
    assert unlinked > 10_000 and len(set(found.values())) > 20


def test_pipeline_over_small_tables(spark, tmp_path):
    """Made-up documents of two kinds: prose that the labels call good, and symbols."""
    rng = random.Random(6)
    vocabulary = ["".join(rng.choices("aeioulmnrst", k=rng.randint(2, 7))) for _ in range(900)]

    def prose(n=60):
        return " ".join(rng.choices(vocabulary, k=n))

    good = [prose() for _ in range(120)]
    item = prose(12)
    good[100] = good[10]  # an exact copy
    good[101] = good[11] + " end"  # a near copy
    passage = prose(60)
    good[12] += " " + passage
    good[102] = passage + " " + good[102]
    good[103] += " " + item
    poor = [" ".join(rng.choices(["#$%", "@@", "0x0", "||", "~~~"], k=60)) for _ in range(60)]
    rows = [(i, t, "en", f"s{i % 3}") for i, t in enumerate(good + poor)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i < 120), 0) for i in range(180) if i % 2]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("b1", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(found) == set(range(120)) - {100, 101, 103}
    assert found[12].text == good[12] and found[102].text.split() == good[102].split()[60:]
    places = [r.position for r in found.values() if r.position is not None]
    assert len(places) > 50 and places == sorted(places)


def test_long_documents_with_much_in_common_are_told_apart_in_the_join(spark, monkeypatch):
    """Made-up documents that share three quarters of their shingles: none are near
    duplicates, and the pairs that leave the join are not all pairs."""
    common = [f"common{i}" for i in range(860)]
    texts = [(doc, " ".join(common + [f"own{doc}x{i}" for i in range(140)])) for doc in range(30)]
    joined, store = [], near_duplicates.stored

    def counting(frame, name):
        result = store(frame, name)
        if name == "joined-pairs":
            joined.append(result.count())
        return result

    monkeypatch.setattr(near_duplicates, "stored", counting)
    groups = near_duplicates.group_similar(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in groups} == {doc: doc for doc, _ in texts}
    assert joined[-1] < len(texts)
