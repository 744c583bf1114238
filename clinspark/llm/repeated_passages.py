"""Remove passages that occur more than once anywhere in the corpus.

A byte goes if a string of ``width`` bytes that covers it also starts at another place. Comparing
every such string would shuffle many times the corpus. Instead each string is filed under its
anchor, the substring of ``ANCHOR`` bytes with the smallest hash: equal strings have equal anchors,
and neighbouring strings mostly share one, so the corpus becomes runs of some seventy strings each.

1. Anchors that occur once settle their runs at once: nothing in them repeats.
2. Runs that are equal as a whole repeat as a whole.
3. Different runs with the same anchor, at the borders of shared passages, are compared string by
   string, each distinct run once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinspark.llm.arrow_text import BASE, id_and, mix, sliding_min, text_bytes, text_slices, window_hashes
from clinspark.llm.decontamination import ranges
from clinspark.session import Stager

ANCHOR = 64

# Distinct runs of one anchor that one task compares; the strings of larger groups are counted by
# a distributed aggregation.
GROUP_RUNS = 20_000

# The most frequent runs, told by value. Of the others, none holds more than a thousandth of the places.
FREQUENT_RUNS = 1000

# Bytes of runs that are compared at a time.
COMPARED_BYTES = 4 << 20

PLACE_BITS = np.uint64(24)


def runs_of_strings(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """Maximal runs of strings with the same anchor: text, first string, number, anchor and run hash."""
    hashes = window_hashes(data, width)
    if not len(hashes):
        none = np.zeros(0, np.int64)
        return none, none, none, none, none
    anchors = window_hashes(data, ANCHOR)
    # The place in the low bits makes the leftmost of equal anchors the smallest.
    place = np.arange(len(anchors), dtype=np.uint64) & np.uint64((1 << 24) - 1)
    least = sliding_min((anchors >> PLACE_BITS << PLACE_BITS) | place, width - ANCHOR + 1)
    size = np.maximum(np.diff(offsets) - width + 1, 0)
    inside = ranges(offsets[:-1], offsets[:-1] + size)
    if not len(inside):
        return runs_of_strings(data[:0], offsets[:1], width)
    text = np.repeat(np.arange(len(size)), size)
    own = least[inside]
    first = np.flatnonzero(np.concatenate([[True], (own[1:] != own[:-1]) | (text[1:] != text[:-1])]))
    count = np.diff(np.append(first, len(own)))
    start = inside[first]
    step = (own[first] - (start.astype(np.uint64) & np.uint64((1 << 24) - 1))) & np.uint64((1 << 24) - 1)
    run = mix((hashes[start] * BASE + hashes[start + count - 1]) * BASE + count.astype(np.uint64))
    return text[first], start - offsets[text[first]], count, anchors[start + step.astype(np.int64)].view(np.int64), run.view(np.int64)


def _runs(documents: DataFrame, width: int, kind: str) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches):
            text, start, count, anchor, run = runs_of_strings(data, offsets, width)
            yield pa.RecordBatch.from_arrays(
                [rows.column("id").take(pa.array(text)), pa.array(start.astype(np.int32)), pa.array(count.astype(np.int32)), pa.array(anchor), pa.array(run)],
                ["id", "start", "n", "anchor", "run"],
            )

    return documents.mapInArrow(find, f"id {kind}, start int, n int, anchor long, run long")


def _snippets(located: DataFrame, width: int, kind: str) -> DataFrame:
    """The bytes of each listed run, cut from the texts they are in."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches):
            listed = rows.column("runs")
            flat = listed.flatten()
            text = np.repeat(np.arange(rows.num_rows), np.diff(listed.offsets.to_numpy()))
            start, n = flat.field("start").to_numpy().astype(np.int64), flat.field("n").to_numpy().astype(np.int64)
            # Another text under the same id may be shorter.
            fits = start + n + width - 1 <= np.diff(offsets)[text]
            text, start, n, flat = text[fits], start[fits], n[fits], flat.filter(pa.array(fits))
            first = offsets[text] + start
            raw = data[ranges(first, first + n + width - 1)].tobytes()
            edges = np.concatenate([[0], np.cumsum(n + width - 1)]).astype(np.int32)
            snippet = pa.Array.from_buffers(pa.binary(), len(n), [None, pa.py_buffer(edges), pa.py_buffer(raw)])
            yield pa.RecordBatch.from_arrays(
                [rows.column("id").take(pa.array(text)), flat.field("start"), flat.field("n"), flat.field("anchor"), flat.field("variants"), snippet],
                ["id", "start", "n", "anchor", "variants", "snippet"],
            )

    return located.mapInArrow(cut, f"id {kind}, start int, n int, anchor long, variants long, snippet binary")


def _strings(rows: pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, place within the run and hash of every string in the rows' snippets, apart by anchor."""
    data, offsets = text_bytes(rows.column("snippet"))
    n = np.diff(offsets) - width + 1
    row = np.repeat(np.arange(len(n)), n)
    at = ranges(offsets[:-1], offsets[:-1] + n)
    anchor = rows.column("anchor").to_numpy().view(np.uint64)
    return row, at - offsets[row], mix(window_hashes(data, width)[at] + anchor[row] * BASE)


def _stretches(row: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, first place and length of each stretch of consecutive places."""
    first = np.flatnonzero(np.concatenate([[True], (row[1:] != row[:-1]) | (place[1:] != place[:-1] + 1)])) if len(row) else row
    return row[first], place[first], np.diff(np.append(first, len(row)))


def _compared(snippets: DataFrame, width: int, kind: str) -> DataFrame:
    """Stretches of strings that another run of the same anchor has too."""
    schema = f"id {kind}, start int, n int"

    def marked(rows: pa.RecordBatch, row: np.ndarray, place: np.ndarray) -> pa.RecordBatch:
        of, first, n = _stretches(row, place)
        start = rows.column("start").to_numpy()[of] + first
        return pa.RecordBatch.from_arrays([rows.column("id").take(pa.array(of)), pa.array(start.astype(np.int32)), pa.array(n.astype(np.int32))], ["id", "start", "n"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []

        def settle(rows: pa.RecordBatch) -> pa.RecordBatch:
            row, place, value = _strings(rows, width)
            _, group, count = np.unique(value, return_inverse=True, return_counts=True)
            again = count[group] > 1
            return marked(rows, row[again], place[again])

        for batch in batches:
            waiting.append(batch)
            if sum(b.nbytes for b in waiting) >= COMPARED_BYTES:
                rows = pa.concat_batches(waiting)
                anchor = rows.column("anchor").to_numpy()
                # The last anchor may go on in the next batch.
                whole = int(np.searchsorted(anchor, anchor[-1]))
                if whole:
                    yield settle(rows.slice(0, whole))
                waiting = [rows.slice(whole)]
        if waiting and (rows := pa.concat_batches(waiting)).num_rows:
            yield settle(rows)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            row, place, value = _strings(rows, width)
            start = (rows.column("start").to_numpy()[row] + place).astype(np.int32)
            yield pa.RecordBatch.from_arrays([rows.column("id").take(pa.array(row)), pa.array(start), pa.array(value.view(np.int64))], ["id", "start", "string"])

    small = snippets.where(F.col("variants") <= GROUP_RUNS).repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compare, schema)
    strings = snippets.where(F.col("variants") > GROUP_RUNS).mapInArrow(spread, f"id {kind}, start int, string long")
    repeated = strings.groupBy("string").count().where("count > 1").select("string")
    return small.unionByName(strings.join(repeated, "string").select("id", "start", F.lit(1).alias("n")))


def places_of_repeated_runs(shared: DataFrame, distinct: DataFrame) -> DataFrame:
    """``id``, ``start`` and ``n`` of each run in ``shared`` that ``distinct`` counts more than once.

    A join would send every place of a passage that very many texts share to one task, so the most
    frequent runs are picked where they are stored.
    """
    repeated = distinct.where("copies > 1")
    frequent = F.col("run").isin([r.run for r in repeated.orderBy(F.desc("copies")).limit(FREQUENT_RUNS).select("run").collect()])
    places = shared.where(frequent).unionByName(shared.where(~frequent).join(repeated.where(~frequent), ["anchor", "run"], "semi"))
    return places.select("id", "start", "n")


def repeated_strings(documents: DataFrame, width: int, stager: Stager) -> DataFrame:
    """``id``, ``start`` and ``n``: n strings of ``width`` bytes from ``start`` on that occur elsewhere too."""
    kind = documents.schema["id"].dataType.simpleString()
    runs = _runs(documents, width, kind)
    # Written first, so that both sides of the join are plain exchanges, whose hot keys Spark can split.
    common = stager.stage(runs.groupBy("anchor").count().where("count > 1").select("anchor"), "common_anchors")
    shared = stager.stage(runs.join(common, "anchor"), "shared_runs")
    distinct = stager.stage(
        shared.groupBy("anchor", "run").agg(F.count("*").alias("copies"), F.min(F.struct("id", "start", "n")).alias("one")),
        "distinct_runs",
    )
    whole = places_of_repeated_runs(shared, distinct)
    variants = stager.stage(distinct.groupBy("anchor").agg(F.count("*").alias("variants")).where("variants > 1"), "variants")
    open_runs = distinct.join(variants, "anchor").groupBy("one.id").agg(F.collect_list(F.struct("one.start", "one.n", "anchor", "variants")).alias("runs"))
    snippets = stager.stage(_snippets(documents.join(open_runs, "id"), width, kind), "open_runs")
    return whole.unionByName(_compared(snippets, width, kind))


def remove_repeated_passages(documents: DataFrame, width: int = 200, id_column: str = "doc_id", keep_text: bool = True) -> DataFrame:
    """Cut every byte that a repeated string of ``width`` bytes covers out of each text.

    Returns the id with ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs), the SHA-256
    ``kept_sha256`` of the remaining bytes and, if ``keep_text``, the text ``kept`` of all characters
    that are left whole. Strings
    are judged on the input and never reach into another text; overlapping ones and those within one
    text count. Null and short texts keep all they have. Other columns are ignored.

    Ids tell texts apart. Repeated rows repeat each other's text, so both lose it; of different
    texts under one id, each loses the places where any of them repeats. Rows without an id keep
    their text.
    """
    rows = documents.select(documents[id_column].alias("id"), documents["text"])
    schema = id_and(documents, id_column, "n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept string" * keep_text)
    marks = repeated_strings(rows, width, Stager(documents.sparkSession)).groupBy("id").agg(F.collect_list(F.struct("start", "n")).alias("marks"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in text_slices(batches):
            listed = part.column("marks")
            flat = listed.flatten()
            text = np.repeat(np.arange(part.num_rows), np.diff(np.concatenate([[0], np.cumsum(listed.value_lengths().fill_null(0).to_numpy())])))
            first = offsets[text] + flat.field("start").to_numpy()
            change = np.zeros(len(data) + 1, np.int64)
            np.add.at(change, np.minimum(first, offsets[text + 1]), 1)
            np.add.at(change, np.minimum(first + flat.field("n").to_numpy() + width - 1, offsets[text + 1]), -1)
            gone = np.cumsum(change[:-1]) > 0
            n_bytes = np.diff(offsets)
            owner = np.repeat(np.arange(len(n_bytes)), n_bytes)
            opens = gone & np.concatenate([[True], ~gone[:-1] | (owner[1:] != owner[:-1])])[: len(gone)]
            kept = [data[a:b][~gone[a:b]].tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            columns = {
                id_column: part.column("id"),
                "n_bytes": pa.array(n_bytes, pa.int64()),
                "n_removed": pa.array(np.bincount(owner[gone], minlength=len(n_bytes)), pa.int64()),
                "n_spans": pa.array(np.bincount(owner[opens], minlength=len(n_bytes)), pa.int64()),
                "kept_sha256": pa.array([hashlib.sha256(k).hexdigest() for k in kept]),
            }
            if keep_text:
                lead = data & 0xC0 != 0x80
                if len(data):
                    gone = np.logical_or.reduceat(gone, np.flatnonzero(lead))[np.cumsum(lead) - 1]
                columns["kept"] = pa.array([data[a:b][~gone[a:b]].tobytes().decode() for a, b in zip(offsets[:-1], offsets[1:], strict=True)])
            yield pa.RecordBatch.from_pydict(columns)

    return rows.join(marks, "id", "left").mapInArrow(cut, schema)
