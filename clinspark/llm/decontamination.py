"""Find benchmark passages in training documents with an FM-index for each shard of the corpus.

A document is contaminated when windows of consecutive benchmark words cover a given share of its
words. Each task turns its rows into word numbers, indexes them in shards of bounded size, searches
the windows of all benchmark items backwards through the index and locates their occurrences. Only
runs of words that the benchmark uses, at least as long as its shortest window, can hold an
occurrence, so only they enter the index.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinspark.llm.arrow_text import LOWER, id_and, text_slices, words
from clinspark.llm.fm_index import FMIndex

# ASCII digits and letters, and every byte of characters beyond ASCII.
WORD_BYTES = np.zeros(256, bool)
WORD_BYTES[48:58] = WORD_BYTES[97:123] = WORD_BYTES[128:] = True

# Words in one index.
SHARD_WORDS = 1 << 20

# Text of the benchmark that tasks may hold; a suite is a curated set, far below this.
MAX_BENCHMARK_BYTES = 256 << 20


@dataclass
class Windows:
    """Distinct windows of all benchmark items as word numbers, and the items that have them."""

    vocabulary: np.ndarray
    patterns: np.ndarray
    lengths: np.ndarray
    items: list[str]
    first_item: np.ndarray
    item_of: np.ndarray


def benchmark_windows(item_ids: list, texts: list[str | None], width: int) -> Windows:
    """All windows of ``width`` words; an item with fewer words is one window, one without has none."""
    data, offsets = np.frombuffer("".join(t or "" for t in texts).encode(), np.uint8), np.cumsum([0] + [len((t or "").encode()) for t in texts])
    _, _, value, item = words(LOWER[data], offsets, WORD_BYTES)
    vocabulary, number = np.unique(value, return_inverse=True)
    number = number + 1
    found: dict[tuple[int, ...], set[int]] = {}
    # Repeated items are one.
    names = {str(i): k for k, i in enumerate(dict.fromkeys(map(str, item_ids)))}
    for i in range(len(texts)):
        own = tuple(number[np.searchsorted(item, i) : np.searchsorted(item, i, "right")].tolist())
        for start in range(max(1, len(own) - width + 1) if own else 0):
            found.setdefault(own[start : start + width], set()).add(names[str(item_ids[i])])
    patterns = np.zeros((len(found), width), np.int64)
    for row, window in enumerate(found):
        patterns[row, : len(window)] = window
    owners = [sorted(v) for v in found.values()]
    return Windows(
        vocabulary,
        patterns,
        np.array([len(w) for w in found], np.int64),
        list(names),
        np.cumsum([0] + [len(o) for o in owners]),
        np.array([i for o in owners for i in o], np.int64),
    )


def ranges(first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """All integers of the ranges [first, end), one range after another."""
    size = end - first
    return np.repeat(first - np.cumsum(size) + size, size) + np.arange(int(size.sum()))


class Shard:
    """Rows of one task whose benchmark words go into one index."""

    def __init__(self, windows: Windows):
        self.windows = windows
        self.ids: list[pa.Array] = []
        self.counts: list[np.ndarray] = []
        self.spans: list[tuple[np.ndarray, np.ndarray]] = []
        self.symbols: list[np.ndarray] = []
        self.places: list[np.ndarray] = []
        self.n_words = self.n_docs = self.n_kept = 0

    def add(self, ids: pa.Array, data: np.ndarray, offsets: np.ndarray) -> None:
        w = self.windows
        start, end, value, doc = words(LOWER[data], offsets, WORD_BYTES)
        self.ids.append(ids)
        self.counts.append(np.bincount(doc, minlength=len(ids)))
        self.n_docs += len(ids)
        if len(value) and len(w.lengths):
            symbol = np.searchsorted(w.vocabulary, value)
            known = w.vocabulary[np.minimum(symbol, len(w.vocabulary) - 1)] == value
            joined = known[1:] & known[:-1] & (doc[1:] == doc[:-1])
            first = np.flatnonzero(known & ~np.concatenate([[False], joined]))
            stop = np.flatnonzero(known & ~np.concatenate([joined, [False]])) + 1
            long = stop - first >= w.lengths.min()
            first, stop = first[long], stop[long]
            # One more place after each run holds the separator.
            at = ranges(first, stop + 1)
            close = np.cumsum(stop + 1 - first) - 1
            run = np.where(at < len(symbol), symbol[np.minimum(at, len(symbol) - 1)] + 1, 0)
            run[close] = 0
            self.symbols.append(run)
            self.places.append(at + self.n_words)
            self.n_kept += len(run)
        self.spans.append((start - offsets[doc], end - offsets[doc]))
        self.n_words += len(value)

    def matches(self) -> tuple[np.ndarray, np.ndarray]:
        """Number of the window and first word of every occurrence."""
        if not self.n_kept:
            none = np.zeros(0, np.int64)
            return none, none
        index = FMIndex(np.concatenate(self.symbols))
        low, high = index.search(self.windows.patterns, self.windows.lengths)
        window = np.repeat(np.arange(len(low)), high - low)
        return window, np.concatenate(self.places)[index.locate(ranges(low, high))]

    def result(self, id_column: str) -> pa.RecordBatch:
        w, counts = self.windows, np.concatenate(self.counts)
        window, at = self.matches()
        change = np.zeros(self.n_words + 1, np.int64)
        np.add.at(change, at, 1)
        np.add.at(change, at + w.lengths[window], -1)
        hit = np.cumsum(change[:-1]) > 0
        doc_start = np.concatenate([[0], np.cumsum(counts)])
        hits_before = np.concatenate([[0], np.cumsum(hit)])
        n_hit = hits_before[doc_start[1:]] - hits_before[doc_start[:-1]]
        # Items by document, each once.
        item = w.item_of[ranges(w.first_item[window], w.first_item[window + 1])] if len(window) else window
        doc = np.repeat(np.searchsorted(doc_start, at, "right") - 1, w.first_item[window + 1] - w.first_item[window]) if len(window) else window
        items: list[list[str]] = [[] for _ in range(self.n_docs)]
        pairs = np.unique(doc * (len(w.items) + 1) + item)
        for d, i in zip((pairs // (len(w.items) + 1)).tolist(), (pairs % (len(w.items) + 1)).tolist(), strict=True):
            items[d].append(w.items[i])
        spans: list[list[dict[str, int]]] = [[] for _ in range(self.n_docs)]
        if hit.any():
            start, end = (np.concatenate([s[k] for s in self.spans]) for k in (0, 1))
            edge = np.zeros(self.n_words + 1, bool)
            edge[doc_start] = True
            first = np.flatnonzero(hit & (edge[:-1] | ~np.concatenate([[False], hit[:-1]])))
            last = np.flatnonzero(hit & (edge[1:] | ~np.concatenate([hit[1:], [False]])))
            for d, a, b in zip((np.searchsorted(doc_start, first, "right") - 1).tolist(), start[first].tolist(), end[last].tolist(), strict=True):
                spans[d].append({"start": a, "end": b})
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return pa.RecordBatch.from_arrays(
            [
                pa.concat_arrays(self.ids),
                pa.array(counts, pa.int64()),
                pa.array(n_hit, pa.int64()),
                pa.array([sorted(i) for i in items], pa.list_(pa.string())),
                pa.array([hashlib.sha256(",".join(sorted(i)).encode()).hexdigest() for i in items]),
                pa.array(spans, kind),
            ],
            [id_column, "n_words", "n_hit", "items", "items_sha256", "spans"],
        )


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, width: int = 13, percent: int = 5, id_column: str = "doc_id") -> DataFrame:
    """Judge every document against the word windows of the benchmark.

    Returns the id, ``n_words``, ``n_hit`` (words inside any occurrence), ``items`` (ids of the
    items that occur, sorted as strings) and their hash, ``spans`` (merged byte ranges of the hit
    words) and ``contaminated`` (at least ``percent`` per cent of the words are hit). Null and empty
    texts have no words and are clean; repeated rows are judged each; an empty benchmark hits
    nothing. Other columns are ignored.
    """
    size = benchmark.select(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > MAX_BENCHMARK_BYTES:
        raise ValueError(f"the benchmark has {size} bytes of text; judge it in parts of at most {MAX_BENCHMARK_BYTES}")
    rows = benchmark.select("item_id", "text").collect()
    shared = documents.sparkSession.sparkContext.broadcast(benchmark_windows([r[0] for r in rows], [r[1] for r in rows], width))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = Shard(shared.value)
        for part, data, offsets in text_slices(batches):
            shard.add(part.column("id"), data, offsets)
            if shard.n_words >= SHARD_WORDS:
                yield shard.result(id_column)
                shard = Shard(shared.value)
        if shard.n_docs:
            yield shard.result(id_column)

    schema = id_and(documents, id_column, "n_words long, n_hit long, items array<string>, items_sha256 string, spans array<struct<start:long,end:long>>")
    found = documents.select(documents[id_column].alias("id"), documents["text"]).mapInArrow(judge, schema)
    return found.withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * 100 >= F.col("n_words") * percent))
