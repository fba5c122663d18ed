"""Corpus operators against brute force on small made-up rows."""

import random
from collections import Counter
from datetime import datetime

import numpy as np
import pytest

from shelfcast.llm import (
    curriculum,
    decontamination,
    embeddings,
    language,
    main_text,
    near_duplicates,
    passages,
    quality,
    recurrence,
    revisits,
    url_lists,
)

SCHEMA = "doc_id long, text string, source string, size string"


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: unrelated ones, exact and near copies, shared passages, and
    odd rows (null, empty, one word, one word repeated, other white space)."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(400)]
    base = [rng.choices(words, k=rng.randint(5, 120)) for _ in range(40)]
    shared = rng.choices(words, k=30)
    near = []
    for text in base[:25]:
        copy = list(text)
        for _ in range(rng.randint(0, 3)):
            copy[rng.randrange(len(copy))] = "changed"
        near.append(copy)
    mixed = [text[:20] + shared + text[20:] for text in base[25:]]
    rows = [" ".join(text) for text in base + near + mixed + base[:3]]
    rows += [None, "", " \t\n", "one", "same " * 60, " ".join(base[0]).replace(" ", " "), "\n".join(base[1]).upper()]
    rng.shuffle(rows)
    return dict(enumerate(rows, 1))


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, text, None if i % 7 == 0 else f"s{i % 4}", "x") for i, text in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def _split(text):
    return text.encode().split() if text else []


def _components(ids, links):
    lowest = {i: i for i in ids}
    while True:
        before = dict(lowest)
        for a, b in links:
            lowest[a] = lowest[b] = min(lowest[a], lowest[b])
        if before == lowest:
            return lowest


def test_near_duplicates_equal_all_pairs(documents, texts):
    sets = {}
    for i, text in texts.items():
        words = [w.lower() for w in _split(text)]
        sets[i] = {tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    expected = _components(sets, links)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.group_similar(documents, frequent=2).collect()}
    assert found == {i: (len(sets[i]), expected[i]) for i in sets}
    assert len(set(expected.values())) < len(sets) - 10


def test_one_row_of_each_near_duplicate_group_stays(spark):
    """Made-up rows: loaded twice, without doc_id, and without words."""
    a, b, c, d = (" ".join(f"{name}{i}" for i in range(60)) for name in "abcd")
    rows = [(1, a), (1, a), (2, a), (None, a), (None, a + " end"), (7, b + " end"), (None, b), (None, b), (8, b)]
    rows += [(None, c), (None, c), (None, c.upper()), (9, d), (10, ""), (10, ""), (None, None), (None, None)]
    frame = spark.createDataFrame([(i, text, "x") for i, text in rows], "doc_id long, text string, source string").repartition(3)
    kept = Counter((r.doc_id, r.text and r.text.lower()) for r in near_duplicates.keep_one_of_each(frame).collect())
    assert kept == {(1, a): 1, (7, b + " end"): 1, (None, c): 1, (9, d): 1, (10, ""): 2, (None, None): 2}


@pytest.mark.parametrize("per_automaton", [4, 20_000])
def test_repeated_windows_equal_brute_force(documents, texts, per_automaton):
    first = {}
    for i, text in sorted(texts.items()):
        words = _split(text)
        for k in range(len(words) - 12):
            first.setdefault(tuple(words[k : k + 13]), i)
    expected = {}
    for i, text in texts.items():
        words = _split(text)
        if starts := [k for k in range(len(words) - 12) if first[tuple(words[k : k + 13])] < i]:
            expected[i] = starts
    found = passages.repeated_windows(documents, per_automaton=per_automaton).collect()
    assert {r.doc_id: sorted(r.starts) for r in found} == expected and expected


def test_removed_words_leave_the_rest_untouched(spark):
    passage = " ".join(f"w{i}" for i in range(15))
    rows = spark.createDataFrame([(1, passage), (2, f"keep\n{passage}\t this"), (3, None)], "doc_id long, text string")
    found = {r.doc_id: (" ".join(r.text.split()) if r.text else r.text, r.n_words, r.n_removed) for r in passages.remove_repeats(rows).collect()}
    assert found == {1: (passage, 15, 0), 2: ("keep this", 17, 15), 3: (None, 0, 0)}


def test_benchmark_windows(spark):
    item = "Alpha beta gamma delta epsilon zeta eta theta iota kappa lambda"
    benchmark = spark.createDataFrame([(1, item), (2, "two words"), (3, None), (4, "...")], "item_id long, text string")
    rows = [(1, f"x {item.upper()}! y"), (2, "has TWO, words and two-words"), (3, item[6:-7]), (4, None), (5, "")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: (r.n_hit, r["items"]) for r in decontamination.contamination(documents, benchmark).collect()}
    assert found == {1: (11, ["1"]), 2: (4, ["2"])}
    assert {r.doc_id for r in decontamination.drop_contaminated(documents, benchmark).collect()} == {2, 3, 4, 5}
    assert decontamination.drop_contaminated(documents, benchmark.limit(0)).count() == 5


@pytest.mark.parametrize("per_bucket", [3, 10_000])
def test_mix_reaches_its_targets_in_any_bucketing(documents, texts, per_bucket):
    rows = curriculum.mix_sources(documents, rows_per_bucket=per_bucket).collect()
    assert {r.doc_id: r.size for r in rows} == {i: len(_split(text)) for i, text in texts.items()}
    taken = Counter()
    for row in rows:
        taken[row.source] += row.taken
        assert row.taken <= 3 * row.size and len(row.repeat_positions) <= 3
    targets = {r.source: r.target for r in rows}
    assert all(abs(taken[s] - target) <= 1 for s, target in targets.items())
    assert sum(targets.values()) == pytest.approx(sum(r.size for r in rows))
    places = [r.position for r in rows if r.position is not None]
    assert places == sorted(places) and 0 <= places[0] <= places[-1] <= 1


def test_the_mix_is_the_same_for_any_number_of_buckets(documents):
    one, many = (
        {r.doc_id: (r.taken, r.position, r.repeat_positions) for r in curriculum.mix_sources(documents, rows_per_bucket=n).collect()}
        for n in (10_000, 3)
    )
    assert one == many


def test_a_small_source_stops_at_three_passes(spark):
    rows = [(1, "a " * 10, "a"), (2, "b " * 90, "b")]
    mixed = curriculum.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {r.source: (r.target, r.taken) for r in mixed} == {"a": (30.0, 30), "b": (70.0, 70)}


def test_embedding_links_equal_all_pairs(spark):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((12, 16))
    vectors = [c + 0.08 * rng.standard_normal(16) * rng.integers(0, 3) for c in centres for _ in range(8)]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, []), (904, [1.0, None]), (905, [2.0] * 3)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    lowest = _components(range(len(rows)), list(zip(*map(list, np.nonzero(linked)))))
    expected = {i: (int(linked[i].sum()), lowest[i]) for i in lowest} | {i: (0, i) for i, _ in odd}
    for block_rows in (3, 1500):
        found = {r.vec_id: (r.n_links, r.component_id) for r in embeddings.link_embeddings(frame, block_rows=block_rows).collect()}
        assert found == expected


def test_quality_and_language_on_held_out_texts(spark):
    rng = random.Random(1)
    kinds = {"xx": ["lorn", "tesk", "marn", "olp"], "yy": ["aiu", "oea", "uio", "eia"]}

    def text(lang):
        return " ".join("".join(rng.choices(kinds[lang], k=2)) for _ in range(30))

    rows = [(i, lang, text(lang) if i % 3 else text(lang).replace(" ", " ### ")) for i in range(300) for lang in [("xx", "yy")[i % 2]]]
    documents = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)], "doc_id long, quality int")
    model = quality.train_quality(documents, labels)
    right = [(model.score(quality.text_features(t.encode())) >= 0.3) == (i % 3 > 0) for i, _, t in rows[200:]]
    assert np.mean(right) > 0.95 and 0 <= model.score(quality.text_features(None)) <= 1
    profiles = language.learn_profiles(documents.where("doc_id < 200"))
    assert np.mean([profiles.closest(t)[0] == lang for _, lang, t in rows[200:]]) > 0.95
    assert profiles.closest(None) == profiles.closest("12 !") == ("und", 0.0)
    assert quality.train_quality(documents, labels.limit(0)).score(quality.text_features(b"x")) == 0.5


def test_main_text_of_an_unseen_layout():
    page = """<nav><a>Home</a></nav><article><h1>Title &amp; more</h1><p>First  line,<br>with a break.<p>Second one.</article>
    <script>var p = "<p>no</p>"</script><footer>Imprint</footer>"""
    model = main_text.train_text_model()
    assert model.extract(page) == "Title & more\nFirst line, with a break.\nSecond one."
    assert model.extract(None) == model.extract("") == ""


@pytest.mark.parametrize("start", ["<body>", "", "<noscript><img src=x><body>"])
def test_a_head_without_end_tag_hides_no_text(start):
    page = f"<html><head><meta charset=utf-8><title>Name</title><style>p {{}}</style>\n{start}<p>First words.<p>More words."
    assert [block.text for block in main_text.leaf_blocks(page)] == ["First words.", "More words."]
    assert [block.text for block in main_text.leaf_blocks("<head><title>Name</title>Plain words.")] == ["Plain words."]


def test_lists_count_as_of_the_fetch_time(spark):
    day = [datetime(2024, 1, d) for d in range(1, 11)]
    changes = [("bad", "example.com", day[2], True), ("bad", "example.com", day[5], False), ("ads", "x.example.com", day[0], True)]
    changes = spark.createDataFrame(changes, "list_name string, domain string, changed_at timestamp, listed boolean")
    captures = [(1, "http://X.example.com:80/a", day[1]), (2, "https://x.example.com", day[3]), (3, "http://example.com/", day[5]), (4, None, day[3]), (5, "http://myexample.com", None)]
    captures = spark.createDataFrame(captures, "capture_id long, url string, fetched_at timestamp")
    for days in (1, 30):
        found = {r.capture_id: r.lists for r in url_lists.judge_captures(captures, changes, bucket_days=days).collect()}
        assert found == {1: ["ads"], 2: ["ads", "bad"], 3: [], 4: [], 5: []}


def test_revisits_take_the_latest_earlier_response(spark):
    day = [datetime(2024, 1, d) for d in range(1, 11)]
    rows = [
        (1, "http://a.org/", day[0], 200, {"ETag": "1", "Content-Type": "text/html", "Date": "one"}),
        (2, "https://A.org", day[4], 304, {"etag": 'W/1', "Content-Type": "none", "Date": "two"}),
        (3, "http://a.org#top", day[5], 200, {"ETag": "2"}),
        (4, "http://a.org", day[6], 304, {"ETag": "1"}),
        (5, "http://b.org", day[6], 304, None),
        (6, None, day[0], 200, {"ETag": "1"}),
        (7, None, day[6], 304, {"ETag": "1"}),
        (8, "http://a.org", None, 304, None),
    ]
    records = spark.createDataFrame(rows, "record_id long, url string, fetched_at timestamp, status int, headers map<string,string>")
    for period in ("day", "year"):
        found = {r.record_id: (r.base_id, r.outcome, r.headers) for r in revisits.resolve_revisits(records, period).collect()}
        assert found[2] == (1, "resolved", {"etag": "W/1", "content-type": "text/html", "date": "two"})
        assert found[4][:2] == (3, "changed") and found[5] == (None, "missing", {})
        assert found[7] == (None, "missing", {"etag": "1"}) and found[8] == (None, "missing", {})
        assert set(found) == {2, 4, 5, 7, 8}


def test_empty_documents_give_empty_results(spark, documents):
    none = documents.limit(0)
    assert near_duplicates.group_similar(none).count() == 0
    assert passages.remove_repeats(none).count() == 0
    assert curriculum.mix_sources(none).count() == 0
    assert embeddings.link_embeddings(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_a_copied_text_is_one_run_of_windows_per_stretch(spark):
    """Made-up texts: 400 words and their copy. Runs take far less room than a number per window."""
    text = " ".join(f"w{i}" for i in range(400))
    rows = spark.createDataFrame([(1, text), (2, text)], "doc_id long, text string")
    (row,) = passages._repeated_runs(rows, 13, 20_000).collect()
    runs = sorted(zip(row.runs[::2], row.runs[1::2]))
    assert row.doc_id == 2 and [i for start, stop in runs for i in range(start, stop)] == list(range(388))
    assert len(row.runs) < 388 * 0.7


def test_filters_grow_with_the_texts_within_bounds(spark):
    texts = spark.createDataFrame([("x" * 1000,), (None,)], "text string")
    assert recurrence.filter_bits_for(texts) == recurrence.FILTER_BITS
    assert recurrence.filter_bits_for(texts.limit(0)) == recurrence.FILTER_BITS
    many = spark.range(1 << 22).selectExpr("repeat('x', 1000) AS text")
    assert recurrence.FILTER_BITS < recurrence.filter_bits_for(many) <= recurrence.MOST_FILTER_BITS
