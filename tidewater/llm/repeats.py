"""Removal of long passages that occur more than once in a corpus, byte by byte.

Documents are dealt into batches. Each batch gets a suffix array: its suffixes sorted by a 64-bit fingerprint of their
first ``length`` bytes, as only suffixes that agree in all of these count. The fingerprint space is cut into parts, and
each part keeps a logarithmic family of such arrays: a new batch's array is scanned against every level, and levels of
equal size merge into one of the next size.

Most suffixes never leave their batch. In a first exchange each batch sends one suffix of about sixty, picked by content
so that equal passages pick alike, with a fingerprint of the stretch around it. A stretch that occurs again whole is a
repeat as it stands. Only where the picked suffix occurs again with other surroundings do all suffixes of the stretch
take part in the second exchange, which finds where the match ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.words import mix, texts_of

#: Text in one batch, and the suffixes that one part of the fingerprint space should get in an exchange.
BYTES_PER_BATCH, SUFFIXES_PER_PART = 4 << 20, 1 << 20
#: Suffixes fingerprinted at once, whatever the length of a text.
_SPAN = 1 << 17
_BASE = 0x9E3779B97F4A7C15
_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


class _Fingerprints:
    """Fingerprints of substrings: a polynomial of the bytes that does not depend on where the substring stands."""

    def __init__(self, length: int):
        size = _SPAN + length + 1
        self.powers = np.cumprod(np.full(size, _BASE, np.uint64))
        self.inverse = np.cumprod(np.full(size, pow(_BASE, -1, 1 << 64), np.uint64))

    def load(self, text: np.ndarray) -> None:
        self.sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(_BYTES[text] * self.powers[: len(text)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])

    def all(self, length: int) -> np.ndarray:
        count = len(self.sums) - length
        return mix((self.sums[length:] - self.sums[:count]) * self.inverse[:count])


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every run of ``width`` values."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span += step
    return values


class _Batch:
    """The texts of a batch on end, and the stretches of suffixes that share their picked suffix."""

    def __init__(self, texts: list[bytes], length: int):
        self.length = length
        self.text = np.frombuffer(b"".join(texts), np.uint8)
        self.ends = np.cumsum([len(text) for text in texts], dtype=np.int64)
        self.prints = _Fingerprints(length)
        found = list(self._stretches())
        columns = zip(*found) if found else ([np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0, np.uint64)], [np.empty(0, np.uint64)])
        self.first, self.count, self.core, self.whole = (np.concatenate(c) for c in columns)
        # what the exchange asks about: each distinct stretch, and each distinct picked suffix
        self.stretches, self.example, self.stretch = np.unique(mix(self.core * np.uint64(_BASE) + self.whole), return_index=True, return_inverse=True)
        self.cores, some, self.group = np.unique(self.core, return_index=True, return_inverse=True)
        self.marks = self.whole[some]
        self.times = np.minimum(np.bincount(self.stretch, minlength=len(self.stretches)), 2).astype(np.uint8)
        mixed = np.bincount(self.group, weights=self.whole != self.marks[self.group], minlength=len(self.cores)) > 0
        self.mixed = mixed.astype(np.uint8)

    def _stretches(self) -> Iterator[tuple[np.ndarray, ...]]:
        """First suffix, number of suffixes, fingerprint of the picked one and of the whole stretch."""
        core_length = max(1, self.length // 4)
        begins = np.concatenate([[0], self.ends[:-1]])
        for at in range(0, len(self.text) - self.length + 1, _SPAN):
            part = self.text[at : at + _SPAN + self.length - 1]
            self.prints.load(part)
            cores = self.prints.all(core_length)
            places = np.arange(len(cores), dtype=np.uint64)
            # the place in the low bits: among equal ones the first is picked
            picked = _least((cores & ~np.uint64(0x3FFFF)) | places, self.length - core_length + 1) & np.uint64(0x3FFFF)
            inside = np.zeros(len(picked) + 1, np.int64)
            touched = slice(np.searchsorted(self.ends, at, "right"), np.searchsorted(begins, at + len(picked), "left"))
            for begin, end in zip(begins[touched], self.ends[touched] - self.length + 1):
                if end > max(begin, at):
                    inside[max(begin - at, 0)] += 1
                    inside[min(end - at, len(picked))] -= 1
            starts = np.flatnonzero(np.cumsum(inside[:-1]))
            if len(starts):
                own = picked[starts]
                cut = np.flatnonzero(np.concatenate([[True], (own[1:] != own[:-1]) | (np.diff(starts) > 1)]))
                last = starts[np.append(cut[1:], len(starts)) - 1]
                yield starts[cut] + at, last - starts[cut] + 1, cores[own[cut].astype(np.int64)], self.prints.of(starts[cut], last + self.length)

    def suffixes(self, stretches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All suffixes of these stretches: fingerprints in ascending order, and places."""
        prints, places = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
        first, count = self.first[stretches], self.count[stretches]
        order = np.argsort(first)
        first, count = first[order], count[order]
        block = first // _SPAN
        for number in np.unique(block):
            own = block == number
            at = int(number) * _SPAN
            self.prints.load(self.text[at : at + _SPAN + self.length - 1])
            starts = np.repeat(first[own] - np.concatenate([[0], np.cumsum(count[own])[:-1]]), count[own]) + np.arange(count[own].sum())
            prints.append(self.prints.of(starts - at, starts - at + self.length))
            places.append(starts)
        prints, places = np.concatenate(prints), np.concatenate(places)
        order = np.argsort(prints)
        return prints[order], places[order]


def _edges(keys: np.ndarray, parts: int) -> np.ndarray:
    """Where each part of the fingerprint space begins and ends among sorted keys."""
    width = (1 << 64) // parts + 1
    return np.append(np.searchsorted(keys, np.array([p * width for p in range(parts)], np.uint64)), len(keys))


def _message(rows: list[tuple], columns: dict[str, pa.DataType]) -> pa.Table:
    return pa.table([pa.array(c, kind) for c, kind in zip(zip(*rows) if rows else [()] * len(columns), columns.values())], list(columns))


#: Kinds of questions in the first exchange.
STRETCH, PICKED = 0, 1
_QUESTIONS = {"batch": pa.int64(), "kind": pa.int64(), "part": pa.int64(), "keys": pa.binary(), "marks": pa.binary(), "flags": pa.binary()}
_ANSWERS = {"batch": pa.int64(), "kind": pa.int64(), "part": pa.int64(), "answers": pa.binary()}
_SUFFIXES = {"batch": pa.int64(), "part": pa.int64(), "prints": pa.binary(), "places": pa.binary(), "starts": pa.binary(), "ends": pa.binary()}
_REPEATS = {"batch": pa.int64(), "starts": pa.binary(), "ends": pa.binary()}


def _ddl(columns: dict[str, pa.DataType]) -> str:
    return ", ".join(f"{name} {'long' if kind == pa.int64() else 'binary'}" for name, kind in columns.items())


def _ordered(table: pa.Table) -> pa.Table:
    """Rows of a batch in one order for all exchanges, as they refer to its bytes by place."""
    return table.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _ask(length: int, parts: int):
    def ask(table: pa.Table) -> pa.Table:
        batch, number = _Batch(texts_of(_ordered(table)["text"]), length), table["batch"][0].as_py()
        rows = []
        for kind, keys, marks, flags in (
            (STRETCH, batch.stretches, np.empty(0, np.uint64), batch.times), (PICKED, batch.cores, batch.marks, batch.mixed)
        ):
            edges = _edges(keys, parts)
            for part, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
                if b > a:
                    rows.append((number, kind, part, keys[a:b].tobytes(), marks[a:b].tobytes(), flags[a:b].tobytes()))
        return _message(rows, _QUESTIONS)

    return ask


def _answer(table: pa.Table) -> pa.Table:
    """For a stretch: 1 if it occurs again, and 2 for the first batch that has it. For a picked suffix: 1 if its stretches differ."""
    rows = table.select(["batch", "kind", "part", "keys", "marks", "flags"]).to_pylist()
    keys = [np.frombuffer(row["keys"], np.uint64) for row in rows]
    flags = np.concatenate([np.frombuffer(row["flags"], np.uint8) for row in rows]).astype(np.int64)
    ends = np.cumsum([len(k) for k in keys])
    keys = np.concatenate(keys)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    new = np.concatenate([[True], keys[1:] != keys[:-1]])
    first, group = np.flatnonzero(new), np.cumsum(new) - 1
    total = np.add.reduceat(flags[order], first)
    answers = np.empty(len(order), np.uint8)
    if rows[0]["kind"] == STRETCH:
        answers[order] = (total > 1)[group] + 2 * new
    else:
        marks = np.concatenate([np.frombuffer(row["marks"], np.uint64) for row in rows])[order]
        answers[order] = ((total > 0) | np.logical_or.reduceat(marks != marks[first][group], first))[group]
    return _message(
        [(row["batch"], row["kind"], row["part"], answers[a:b].tobytes()) for row, a, b in zip(rows, [0, *ends[:-1]], ends)], _ANSWERS
    )


def _repeated(arrays: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Keys that occur twice or more in sorted arrays of keys and occurrences, which join a logarithmic family one by one.

    A level holds each key once. Sizes at least double from one level to the next, so a key is merged a logarithmic number
    of times.
    """
    levels = [(np.empty(0, np.uint64), np.empty(0, np.uint8))]
    for keys, times in arrays:
        levels.append((keys, times))
        while len(levels) > 1 and len(levels[-2][0]) <= 2 * len(levels[-1][0]):
            levels.append(_merged(*map(np.concatenate, zip(levels.pop(), levels.pop()))))
    while len(levels) > 1:
        levels.append(_merged(*map(np.concatenate, zip(levels.pop(), levels.pop()))))
    keys, times = levels[0]
    return keys[times > 1]


def _merged(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys, each once, with occurrences summed up to two."""
    if not len(keys):
        return keys, times
    order = np.argsort(keys, kind="stable")  # runs that are sorted already merge in linear time
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.minimum(np.add.reduceat(times[order].astype(np.int64), first), 2).astype(np.uint8)


def _member(values: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each value is among the sorted keys."""
    if not len(keys):
        return np.zeros(len(values), bool)
    return keys[np.minimum(np.searchsorted(keys, values), len(keys) - 1)] == values


def _runs(places: np.ndarray) -> tuple[bytes, bytes]:
    """Starts and ends of the runs in ascending distinct places."""
    cut = np.flatnonzero(np.diff(places) != 1)
    starts = places[np.concatenate([[0], cut + 1])] if len(places) else places
    ends = places[np.append(cut, len(places) - 1)] + 1 if len(places) else places
    return starts.astype(np.int64).tobytes(), ends.astype(np.int64).tobytes()


def _send_suffixes(length: int, question_parts: int, parts: int):
    def send(left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left) or not len(right):
            return _message([], _SUFFIXES)
        batch, number = _Batch(texts_of(_ordered(left)["text"]), length), left["batch"][0].as_py()
        answers = [np.zeros(len(keys), np.uint8) for keys in (batch.stretches, batch.cores)]
        edges = [_edges(keys, question_parts) for keys in (batch.stretches, batch.cores)]
        for kind, part, data in zip(*(right[name].to_pylist() for name in ("kind", "part", "answers"))):
            answers[kind][edges[kind][part] : edges[kind][part + 1]] = np.frombuffer(data, np.uint8)
        again = np.flatnonzero((answers[STRETCH] & 1)[batch.stretch])
        # what repeats whole is known already and travels along to come back with the rest
        rows = [(number, number % parts, b"", b"", batch.first[again].tobytes(), (batch.first + batch.count)[again].tobytes())]
        open_ends = (answers[STRETCH] > 1) & (answers[PICKED][batch.group[batch.example]] > 0)
        prints, places = batch.suffixes(batch.example[open_ends])
        edges = _edges(prints, parts)
        for part, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
            if b > a:
                rows.append((number, part, prints[a:b].tobytes(), places[a:b].astype(np.int32).tobytes(), b"", b""))
        return _message(rows, _SUFFIXES)

    return send


def _answer_suffixes(table: pa.Table) -> pa.Table:
    """Places of the suffixes that occur again, and the stretches that were known before."""
    rows = table.select(["batch", "prints", "places", "starts", "ends"]).to_pylist()
    prints = [np.frombuffer(row["prints"], np.uint64) for row in rows]
    repeated = _repeated(_merged(keys, np.ones(len(keys), np.uint8)) for keys in prints)
    found = []
    for row, own in zip(rows, prints):
        if row["starts"]:
            found.append((row["batch"], row["starts"], row["ends"]))
        places = np.frombuffer(row["places"], np.int32)[_member(own, repeated)]
        if len(places):
            found.append((row["batch"], *_runs(np.sort(places).astype(np.int64))))
    return _message(found, _REPEATS)


def _cut(length: int):
    def cut(left: pa.Table, right: pa.Table) -> pa.Table:
        left = _ordered(left)
        texts = texts_of(left["text"])
        ends = np.cumsum([len(text) for text in texts], dtype=np.int64)
        change = np.zeros(int(ends[-1] if len(ends) else 0) + 1, np.int32)
        for starts, stops in zip(right["starts"].to_pylist(), right["ends"].to_pylist()):
            np.add.at(change, np.frombuffer(starts, np.int64), 1)
            np.add.at(change, np.frombuffer(stops, np.int64) + length - 1, -1)
        covered = np.cumsum(change[:-1]) > 0
        kept, spans = [], []
        for text, end in zip(texts, ends):
            own = covered[end - len(text) : end]
            edges = np.flatnonzero(np.diff(np.concatenate([[False], own, [False]]).astype(np.int8)))
            spans.append([{"start": int(a), "end": int(b)} for a, b in edges.reshape(-1, 2)])
            kept.append(np.frombuffer(text, np.uint8)[~own].tobytes() if len(edges) else text)
        sizes = pa.array([len(text) for text in texts], pa.int64())
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return pa.table([left["doc_id"], sizes, pa.array(kept, pa.binary()), pa.array(spans, kind)], ["doc_id", "n_bytes", "kept", "removed"])

    return cut


def without_repeats(docs: DataFrame, length: int = 200, bytes_per_batch: int = BYTES_PER_BATCH) -> DataFrame:
    """Cut every byte that lies in a string of ``length`` bytes which also starts elsewhere, in any text or the same one.

    Returns doc_id, n_bytes, kept (the bytes that remain, which can end inside a character) and removed (spans of byte
    positions), a row for each row of ``docs``. All copies of a passage are cut, judged on the texts as they came. Texts
    are UTF-8 bytes; a null one is empty. Rows are told apart by their place in the table, so null and repeated ids are
    kept as they are. An empty table gives none. Other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    size = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    batches = max(1, -(-size // bytes_per_batch))
    question_parts = max(1, size // 60 // SUFFIXES_PER_PART)
    suffix_parts = max(1, size // 10 // SUFFIXES_PER_PART)
    dealt = source.withColumn("batch", F.pmod(F.xxhash64("doc_id", "text"), F.lit(batches)))
    answers = (
        dealt.groupBy("batch").applyInArrow(_ask(length, question_parts), _ddl(_QUESTIONS))
        .groupBy("kind", "part").applyInArrow(_answer, _ddl(_ANSWERS))
    )
    repeats = (
        dealt.groupBy("batch").cogroup(answers.groupBy("batch"))
        .applyInArrow(_send_suffixes(length, question_parts, suffix_parts), _ddl(_SUFFIXES))
        .groupBy("part").applyInArrow(_answer_suffixes, _ddl(_REPEATS))
    )
    return dealt.groupBy("batch").cogroup(repeats.groupBy("batch")).applyInArrow(
        _cut(length), "doc_id long, n_bytes long, kept binary, removed array<struct<start long, end long>>"
    )


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What remains of every document without passages of 200 bytes that occur twice: sizes, spans and a digest."""
    cut = without_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return cut.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
