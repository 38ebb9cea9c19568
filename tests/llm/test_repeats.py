from collections import Counter

import numpy as np
import pytest

from tidewater.llm import repeats
from tidewater.llm.periodic import find_runs, periodic_runs
from tidewater.llm.repeats import without_repeats
from tidewater.llm.words import mix


def _passages():
    """Made-up texts with copied, altered and self-repeating passages, and odd rows."""
    random = np.random.default_rng(2)

    def text(size):
        return "".join(random.choice(list("abcdé \n"), size))

    shared = text(70)
    rows = [(i, text(int(random.integers(0, 300)))) for i in range(60)]
    for i in range(60, 90):
        base = rows[int(random.integers(0, 60))][1]
        cut = int(random.integers(0, len(base) + 1))
        rows.append((i, text(5) + base[:cut] + "X" + base[cut + 1 :] + shared[int(random.integers(0, 40)) :]))
    rows += [(100, None), (101, ""), (102, "a" * 500), (103, "ab" * 30), (None, shared), (None, shared), (104, rows[3][1]), (104, rows[3][1])]
    return rows


def _cut_by_counting(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    times = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    found = []
    for (key, _), text in zip(rows, texts):
        covered = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if times[text[i : i + length]] > 1:
                covered[i : i + length] = True
        edges = np.flatnonzero(np.diff(np.concatenate([[0], covered, [0]]).astype(int))).reshape(-1, 2)
        found.append((key, len(text), np.frombuffer(text, np.uint8)[~covered].tobytes(), edges.tolist()))
    return sorted(found, key=str)


@pytest.mark.parametrize("bytes_per_batch, per_part", [(1 << 22, 1 << 20), (700, 40)])
def test_repeated_passages_equal_those_found_by_counting_all_strings(spark, monkeypatch, bytes_per_batch, per_part):
    monkeypatch.setattr(repeats, "SUFFIXES_PER_PART", per_part)
    rows = _passages()
    docs = spark.createDataFrame([(*row, "clash") for row in rows], "doc_id long, text string, batch string")
    found = without_repeats(docs, 20, bytes_per_batch).collect()
    found = [(r.doc_id, r.n_bytes, bytes(r.kept), [[s.start, s.end] for s in r.removed]) for r in found]
    assert sorted(found, key=str) == _cut_by_counting(rows, 20)
    assert without_repeats(docs.limit(0)).count() == 0


def test_a_long_text_is_read_in_spans_with_the_same_result():
    text = np.random.default_rng(1).integers(97, 101, 300_000).astype(np.uint8).tobytes()
    batch = repeats._Batch([text, b"short", text[100_000:200_000]], 50)
    assert batch.count.sum() == len(text) - 49 + 100_000 - 49
    prints, places = batch.suffixes(np.arange(len(batch.first)))
    twice = places[1:][prints[1:] == prints[:-1]]
    assert len(twice) == 100_000 - 49 and (np.diff(prints.astype(object)) >= 0).all()


def _runs_by_lag(words, least=12):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        same = np.concatenate([[0], (words[period:] == words[:-period]).astype(int), [0]])
        for a, b in np.flatnonzero(np.diff(same)).reshape(-1, 2):
            if b - a + period >= max(least, 2 * period):
                found.setdefault((int(a), int(b - a + period)), period)
    return sorted(((a, size, period) for (a, size), period in found.items()), key=lambda run: (run[0], run[2]))


def test_runs_equal_those_of_every_lag():
    random = np.random.default_rng(0)
    for number in range(600):
        words = random.integers(0, int(random.choice([1, 2, 3, 5, 50])), int(random.integers(0, 120))).astype(np.uint64)
        if number % 2 and len(words) > 5:
            at, period = random.integers(0, len(words) // 2), random.integers(1, len(words) // 2)
            words[at:] = np.resize(words[at : at + period], len(words) - at)
        assert [tuple(map(int, run)) for run in find_runs(mix(words + np.uint64(7)))] == _runs_by_lag(words)


def test_one_word_repeated_very_often_is_one_run():
    assert find_runs(np.full(200_000, 5, np.uint64)).tolist() == [[0, 200_000, 1]]


def test_runs_of_texts_collapse_to_one_period(spark):
    rows = [(1, "start " + "one two three " * 5 + "end"), (1, "no run"), (2, None), (3, " \n"), (None, "x\t" * 12), (4, "x " * 11)]  # made up
    docs = spark.createDataFrame([(*row, "clash") for row in rows], "doc_id long, text string, runs string")
    found = [(r.doc_id, [tuple(run) for run in r.runs], r.collapsed) for r in periodic_runs(docs).collect()]
    assert found == [
        (1, [(1, 15, 3)], "start one two three end"), (1, [], "no run"), (2, [], ""), (3, [], ""), (None, [(0, 12, 1)], "x"), (4, [], " ".join("x" * 11)),
    ]
    assert periodic_runs(docs.limit(0)).count() == 0
