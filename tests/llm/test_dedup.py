"""Line, passage, byte and near-copy removal against brute force on rows with odd cases."""

import random
import re
import string
import tracemalloc
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest

from gridloss.llm import components as graphs
from gridloss.llm.byte_repeats import gather_bucket, remove_earlier_bytes, repeated_in_earlier
from gridloss.llm.line_dedup import dedup_lines
from gridloss.llm.ngram_join import similar_documents
from gridloss.llm.window_dedup import remove_repeated_windows
from tests.llm.conftest import prose

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _by_id(df):
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def test_lines_stay_in_their_first_document(documents, odd_texts):
    holders = defaultdict(set)
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(LOWER)
    for i, text in odd_texts:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    expected = {}
    for i, text in odd_texts:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or min(holders[key(x)]) == i]
        expected[i] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    assert _by_id(dedup_lines(documents(odd_texts))) == expected


def test_repeated_windows_go_everywhere(documents, odd_texts):
    size = 7
    windows = Counter(tuple(w[j : j + size]) for _, t in odd_texts for w in [_words(t)] for j in range(len(w) - size + 1))
    expected = {}
    for i, text in odd_texts:
        words = _words(text)
        gone = set()
        for j in range(len(words) - size + 1):
            if windows[tuple(words[j : j + size])] > 1:
                gone.update(range(j, j + size))
        expected[i] = (len(words), len(gone), " ".join(w for j, w in enumerate(words) if j not in gone))
    assert _by_id(remove_repeated_windows(documents(odd_texts), size)) == expected


def test_bytes_of_earlier_documents_go(documents, odd_texts):
    size, seen, expected = 50, set(), {}
    for i, text in sorted(odd_texts):
        data = (text or "").encode()
        strings = [data[j : j + size] for j in range(len(data) - size + 1)]
        gone = sorted({k for j, s in enumerate(strings) if s in seen for k in range(j, j + size)})
        seen.update(strings)
        runs = sum(1 for j, k in enumerate(gone) if not j or gone[j - 1] != k - 1)
        drop = set(gone)
        expected[i] = (len(data), len(gone), runs, bytes(b for k, b in enumerate(data) if k not in drop))
    assert {i: (*r[:3], bytes(r[3])) for i, r in _by_id(remove_earlier_bytes(documents(odd_texts), size)).items()} == expected


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80)])
def test_similar_documents_are_linked(documents, odd_texts, size, percent):
    # Near copies with one word changed at a time, so that the ends of a chain differ a lot.
    text, rows = prose(9, 120).split(), list(odd_texts)
    for i in range(30):
        text[i * 4] = f"changed{i}"
        rows.append((100 + i, " ".join(text)))
    # A passage that many texts hold, as a small or a large part of them, each with a near copy.
    for i in range(24):
        text = [*prose(3, 150).split(), *prose(50 + i, 40 + 15 * i).split()]
        rows.append((200 + 2 * i, " ".join(text)))
        text[170:172] = ["other", "words"]
        rows.append((201 + 2 * i, " ".join(text)))
    # Short texts, whose parts are often empty, each with a near copy.
    for i in range(60):
        text = prose(100 + i, 5 + 2 * i)
        rows += [(300 + 2 * i, text), (301 + 2 * i, text + " more")]
    sets = {}
    for i, t in rows:
        w = _words((t or "").translate(LOWER))
        sets[i] = {tuple(w[j : j + size]) for j in range(max(1, len(w) - size + 1))} if w else set()
    group = {i: i for i in sets}
    linked = [(a, b) for a in sets for b in sets if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in linked:
            group[a] = group[b] = min(group[a], group[b])
    assert _by_id(similar_documents(documents(rows), size, percent)) == {i: (len(s), group[i]) for i, s in sets.items()}


@pytest.mark.parametrize("operator", [dedup_lines, remove_repeated_windows, remove_earlier_bytes, similar_documents])
def test_no_rows_and_rows_without_id(documents, operator):
    assert operator(documents([])).count() == 0
    text = prose(7, 80)
    found = operator(documents([(None, text), (None, None), (1, text), (1, text)]))
    assert sorted((r[0] is None, r[0]) for r in found.collect()) == [(False, 1), (False, 1), (True, None), (True, None)]


def test_small_graphs_are_stored_in_few_files(spark, scratch, monkeypatch):
    # Each round stores its tables, in no more files because there are more shuffle partitions.
    monkeypatch.setattr(graphs, "new_run_folder", lambda spark, name: f"{scratch}/{name}")
    changed = {"spark.sql.shuffle.partitions": "60", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in changed}
    try:
        for k, v in changed.items():
            spark.conf.set(k, v)
        chain = spark.range(1, 400).selectExpr("id as a", "id + if(id % 100 = 0, 0, 1) as b")
        found = {r.node: r.component for r in graphs.components(chain).collect()}
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert found == {i: (i - 1) // 100 * 100 + 1 for i in range(1, 401)}
    tables = [t for t in Path(scratch, "components").iterdir() if t.name != "links"]
    assert tables and max(len(list(t.glob("*.parquet"))) for t in tables) <= graphs.LEAST_FILES


def _cover(spans):
    return {(d, k) for d, at, n in zip(*(x.tolist() for x in spans)) for k in range(at, at + n)}


def test_one_passage_in_very_many_documents_takes_little_memory():
    # Made-up stretches: each shares its end, or a part of it, with all others and begins in its own way.
    size, rng = 50, random.Random(7)
    tail = "".join(rng.choice(string.ascii_lowercase) for _ in range(64))
    texts = [("".join(rng.choice("xyz") for _ in range(16)) + tail[i % 3 :])[:80] for i in range(6000)]

    def bucket(texts):
        counts = np.array([len(t) - size + 1 for t in texts])
        data = np.frombuffer("".join(texts).encode(), np.uint8)
        docs = np.arange(len(texts))[::-1].copy()
        return gather_bucket(iter([(docs, np.zeros(len(texts), np.int64), counts, data)]), size)

    some, seen, expected = texts[:300], {}, set()
    for doc, text in enumerate(reversed(some)):
        for j in range(len(text) - size + 1):
            if seen.setdefault(text[j : j + size], doc) < doc:
                expected.update((doc, k) for k in range(j, j + size))
    for most in (7, 64, 1000, 1 << 15):
        assert _cover(repeated_in_earlier(bucket(some), size, most)) == expected

    tracemalloc.start()
    repeated_in_earlier(bucket(texts), size, 1000)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 60e6
