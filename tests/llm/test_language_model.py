"""The language model against plain Python over small made-up texts."""

import math
import re
import string
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest

from gridloss.llm import language_model
from gridloss.llm.language_model import discounts, score, train
from tests.llm.conftest import prose

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def _tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER)), "\n"]


class PlainModel:
    """The same model, word by word."""

    def __init__(self, texts):
        self.pairs, self.words = Counter(), Counter()
        for tokens in map(_tokens, texts):
            self.words.update(tokens)
            self.pairs.update(zip(["\n", *tokens], tokens))
        by_count = Counter(self.pairs.values())
        self.off = discounts([by_count[i] for i in (1, 2, 3, 4)])
        self.before, self.after = Counter(), defaultdict(list)
        for (v, w), n in self.pairs.items():
            self.before[w] += 1
            self.after[v].append(n)
        by_count = Counter(self.before.values())
        self.word_off = discounts([by_count[i] for i in (1, 2, 3, 4)])

    def alone(self, w):
        take = lambda n: self.word_off[min(n, 3)]
        left = sum(map(take, self.before.values())) / len(self.pairs)
        return (self.before[w] - take(self.before[w])) / len(self.pairs) + left / (len(self.words) + 1)

    def chance(self, v, w):
        if v not in self.words:
            return self.alone(w)
        n = self.pairs[v, w]
        back = sum(self.off[min(x, 3)] for x in self.after[v])
        return (n - self.off[min(n, 3)] + back * self.alone(w)) / self.words[v]

    def scores(self, text):
        tokens = _tokens(text)
        size = sum(self.words.values()) + len(self.words) + 1
        return (
            len(tokens), sum(w in self.words for w in tokens), sum(math.log10((self.words[w] + 1) / size) for w in tokens),
            sum(math.log10(self.chance(v, w)) for v, w in zip(["\n", *tokens], tokens)),
        )


@pytest.mark.parametrize("common", [5, 1 << 20])
def test_scores_equal_those_of_plain_counts(documents, odd_texts, monkeypatch, common):
    monkeypatch.setattr(language_model, "COMMON_WORD", common)
    monkeypatch.setattr(language_model, "FILE_TOKENS", 1000)
    monkeypatch.setattr(language_model, "FILE_WORDS", 20)
    learned = [t for _, t in odd_texts]
    plain = PlainModel(learned)
    assert sum(plain.chance("river", w) for w in [*plain.words, "never seen"]) == pytest.approx(1)
    model = train(documents(odd_texts))
    assert (model.tokens, model.words) == (sum(plain.words.values()), len(plain.words))
    rows = [*odd_texts, (30, "words never seen here"), (31, prose(77, 50)), (31, prose(77, 50)), (None, "river")]
    found = sorted(score(documents(rows), model).collect(), key=lambda r: (r[0] is None, r[0] or 0))
    assert [r[0] for r in found] == [i for i, _ in rows]
    for row, (_, text) in zip(found, rows):
        assert tuple(row)[1:] == pytest.approx(plain.scores(text))


def test_models_of_no_texts_know_nothing(documents):
    model = train(documents([]))
    (row,) = score(documents([(1, "some words")]), model).collect()
    assert tuple(row) == (1, 3, 0, 0.0, 0.0)
    assert score(documents([]), model).count() == 0


def test_neighbours_tell_more_than_words_alone(documents):
    texts = [(i, " ".join(f"{a} {a}{a}" for a in prose(i, 60).split())) for i in range(40)]
    found = score(documents(texts[30:]), train(documents(texts[:30]))).collect()
    assert all(r.score > r.base_score for r in found)


def test_stores_that_workers_cannot_open_are_refused():
    assert language_model.local_folder("file:///a/b") == language_model.local_folder("/a/b") == "/a/b"
    with pytest.raises(ValueError, match="open"):
        language_model.local_folder("hdfs://host/a")


def _peak(work) -> int:
    """Most bytes that ``work`` held at once, beyond those held before it."""
    tracemalloc.start()
    try:
        work()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_counting_tokens_takes_little_more_memory_than_the_tokens():
    tokens = np.random.default_rng(1).integers(0, 1 << 63, 1 << 20, dtype=np.uint64) * np.uint64(2)
    rows, sums = [(some,) for some in np.split(tokens, 16)], []
    by_parts = _peak(lambda: sums.extend(len(language_model.add_up(t)[0]) for (t,) in language_model.by_range(rows)))
    assert sum(sums) == len(np.unique(tokens))
    assert by_parts < tokens.nbytes
    # No objects for single keys: the order, the ordered keys and three results.
    assert _peak(lambda: language_model.add_up(tokens)) < 7 * tokens.nbytes


def test_ranges_hold_every_row_once_and_in_order_of_their_keys():
    rng = np.random.default_rng(2)
    for bits in (0, 3):
        rows = [(rng.integers(0, 1 << 63, n, dtype=np.uint64) >> np.uint64(bits), np.arange(n)) for n in (0, 7, 500)]
        parts = list(language_model.by_range(rows, bits))
        assert sorted(zip(*map(np.concatenate, zip(*parts)))) == sorted(zip(*map(np.concatenate, zip(*rows))))
        filled = [keys for keys, _ in parts if len(keys)]
        assert all(a.max() < b.min() for a, b in zip(filled, filled[1:]))
