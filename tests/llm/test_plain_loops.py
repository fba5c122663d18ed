"""Joins of the corpus operators against plain loops over made-up random rows."""

import random
import re
from datetime import datetime, timedelta

import pytest

from shelfcast.llm import curriculum, decontamination, revisits, url_lists

START = datetime(2024, 1, 1)


def test_list_verdicts(spark):
    """Changes with ties, repeats and removals before additions; captures with odd URLs."""
    rng = random.Random(1)
    domains = ["a.org", "x.a.org", "b.org", "c.b.org", "org"]
    changes = [(rng.choice(["ads", "bad"]), rng.choice(domains), START + timedelta(days=rng.randrange(90)), rng.random() < 0.6) for _ in range(80)]
    changes += changes[:5] + [(None, "a.org", START, True), ("ads", "a.org", None, True)]
    urls = [f"http://{host}/p" for host in [*domains, "y.x.a.org", "za.org", "A.ORG:80"]] + [None, "", "mailto:a.org"]
    captures = [(i, rng.choice(urls), START + timedelta(days=rng.randrange(-5, 100)) if rng.random() < 0.95 else None) for i in range(300)]

    state = {}
    for name, domain, at, listed in changes:
        if name and at:
            state.setdefault((name, domain), {}).setdefault(at, False)
            state[name, domain][at] |= listed

    def active(name, domain, at):
        past = [t for t in state[name, domain] if t <= at]
        return bool(past) and state[name, domain][max(past)]

    expected = {}
    for i, url, at in captures:
        host = re.match(r"http://([^/:]+)", url or "")
        names = [".".join(host[1].lower().split(".")[k:]) for k in range(host[1].count(".") + 1)] if host and at else []
        found = [(name, domain) for name, domain in state if domain in names and active(name, domain, at)]
        expected[i] = sorted({n for n, _ in found}), sorted({d for _, d in found})
    frame = spark.createDataFrame(captures, "capture_id long, url string, fetched_at timestamp")
    listed = spark.createDataFrame(changes, "list_name string, domain string, changed_at timestamp, listed boolean")
    for days in (7, 365):
        found = url_lists.judge_captures(frame, listed, bucket_days=days).collect()
        assert {r.capture_id: (r.lists, r.domains) for r in found} == expected
    assert url_lists.judge_captures(frame.limit(0), listed).count() == 0
    assert all(not r.blocked for r in url_lists.judge_captures(frame, listed.limit(0)).collect())


def test_revisit_bases(spark):
    """Many records of few pages, with equal times and repeated validators."""
    rng = random.Random(2)
    rows = [
        (i, f"http://{rng.choice('ab')}.org", START + timedelta(hours=rng.randrange(200)), rng.choice([200, 304, 304, 404]), {"ETag": rng.choice("123")})
        for i in range(400)
    ]
    expected = {}
    for i, url, at, status, headers in rows:
        if status == 304:
            earlier = [r for r in rows if r[3] == 200 and r[1] == url and r[2] < at]
            base = max(earlier, key=lambda r: (r[2], r[0]), default=None)
            outcome = "missing" if base is None else "resolved" if base[4] == headers else "changed"
            expected[i] = base and base[0], outcome
    frame = spark.createDataFrame(rows, "record_id long, url string, fetched_at timestamp, status int, headers map<string,string>")
    for period in ("day", "month"):
        found = {r.record_id: (r.base_id, r.outcome) for r in revisits.resolve_revisits(frame, period).collect()}
        assert found == expected
    assert revisits.resolve_revisits(frame.limit(0)).count() == 0


@pytest.mark.parametrize("window", [3, 10])
def test_benchmark_hits(spark, window):
    """A small vocabulary, so that windows recur, overlap and share their words."""
    rng = random.Random(window)
    words = ["alpha", "Beta", "g2", "été", "x"]
    items = [(i, " ".join(rng.choices(words, k=rng.randint(1, 14)))) for i in range(12)] + [(12, None), (13, "?!"), (3, "x Beta")]
    texts = [(i, rng.choice([" ", ", ", "-"]).join(rng.choices(words, k=rng.randint(0, 60)))) for i in range(150)] + [(150, None), (151, "")]

    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text or ""))

    wanted = {}
    for item, text in items:
        found = split(text)
        for k in range(max(1, len(found) - window + 1) if found else 0):
            wanted.setdefault(tuple(found[k : k + window]), set()).add(str(item))
    expected = {}
    for i, text in texts:
        found, hit, names = split(text), set(), set()
        for phrase, owners in wanted.items():
            for k in range(len(found) - len(phrase) + 1):
                if tuple(found[k : k + len(phrase)]) == phrase:
                    hit |= set(range(k, k + len(phrase)))
                    names |= owners
        if hit:
            expected[i] = len(hit), sorted(names)
    documents = spark.createDataFrame(texts, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.contamination(documents, benchmark, window).collect()
    assert {r.doc_id: (r.n_hit, r["items"]) for r in found} == expected and len(expected) > 20
    assert decontamination.contamination(documents.limit(0), benchmark, window).count() == 0


def test_positions_follow_the_weight_schedules(spark):
    """Where a document starts in its source's stream, the schedule has used up as much."""
    rows = [(i, "w " * (1 + i % 7), f"s{i % 3}") for i in range(600)]
    mixed = curriculum.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()

    def used(schedule, time):
        steps = [k / 20_000 for k in range(20_000)]
        (t, w), total, so_far = zip(*schedule), 0.0, 0.0
        for at in steps:
            k = max(i for i in range(len(t) - 1) if t[i] <= at)
            weight = w[k] + (w[k + 1] - w[k]) * (at - t[k]) / (t[k + 1] - t[k])
            total += weight
            so_far += weight if at < time else 0
        return so_far / total

    for source, schedule in zip(("s0", "s1", "s2"), curriculum.SCHEDULES):
        stream = sorted((place, r.size, r.target) for r in mixed if r.source == source for place in r.repeat_positions)
        start = 0
        for n, (place, size, target) in enumerate(stream):
            if n % 40 == 0:
                assert used(schedule, place) == pytest.approx(start / target, abs=2e-3)
            start += size
