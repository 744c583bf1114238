"""Near-duplicate documents by a Hamming join of b-bit MinHash signatures.

Documents with equal shingle sets are one class from the start. Each class has a signature of 64
symbols of 16 bits, a symbol of two sets being equal with the probability of their similarity. The
signature is split into 13 chunks. Of two signatures that differ in at most ``DISTANCE`` symbols,
some chunk differs in one symbol at most; so each class is filed under every chunk with every
single symbol left out, and all such pairs meet. Links are confirmed on the full shingle sets. Pairs
that cannot be similar enough are left out before: each set also has the parities of how many
shingles fall to each of 1024 places, and two sets differ in at least as many shingles as parities.

First every member of a bucket is compared with the smallest one only, which joins most buckets to
one component. Members that are still in different components are then all compared with each other.
In crowded buckets, as large families of copies have, that is done in blocks, and members of the
bucket's largest component meet only those outside it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinspark.llm.arrow_text import BASE, LOWER, NOT_SPACE, mix, text_slices, words
from clinspark.llm.components import connected_components
from clinspark.session import Stager

SYMBOLS = 64
CHUNKS = 13

# Two errors in each of 13 chunks would be 26.
DISTANCE = 25

PLACES = 1024

# Members of a bucket that are compared as single pairs; beyond that, blocks of about ``BLOCK`` are.
CROWDED = 32
BLOCK = 256

_FACTORS = np.random.default_rng(11).integers(1 << 62, size=SYMBOLS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BOUNDS = np.linspace(0, SYMBOLS, CHUNKS + 1).round().astype(int)


def shingles(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words and their texts; fewer words are one shingle."""
    _, _, word, owner = words(LOWER[data], offsets, NOT_SPACE)
    count = np.bincount(owner, minlength=len(offsets) - 1)
    first = np.cumsum(count) - count
    value = np.zeros(len(word), np.uint64)
    valid = np.arange(len(word)) - first[owner] <= np.maximum(count[owner] - width, 0)
    for i in range(width):
        inside = np.arange(len(word)) + i < (first + count)[owner]
        follow = np.concatenate([word[i:], np.zeros(min(i, len(word)), np.uint64)])
        value = mix(value * BASE + np.where(inside, follow, np.uint64(i + 1)))
    return value[valid], owner[valid]


def sketch(documents: DataFrame, width: int) -> DataFrame:
    """``id``, ``n_shingles``, ``set_hash``, ``signature`` and ``parity`` of every text; the last three null if it has no word."""
    kind = documents.schema["id"].dataType.simpleString()

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches):
            value, owner = shingles(data, offsets, width)
            size = np.bincount(owner, minlength=rows.num_rows)
            some, edge = np.flatnonzero(size), np.concatenate([[0], np.cumsum(size)])
            n, (sets, signatures, parities) = np.zeros(rows.num_rows, np.int64), ([None] * rows.num_rows for _ in range(3))
            if len(some):
                least = np.stack([np.minimum.reduceat(mix(value * f), edge[some]) for f in _FACTORS], axis=1).astype(np.uint16)
                for i, own in zip(some.tolist(), least, strict=True):
                    distinct = np.unique(value[edge[i] : edge[i + 1]])
                    n[i] = len(distinct)
                    sets[i] = hashlib.blake2b(distinct.tobytes(), digest_size=16).digest()
                    signatures[i] = own.tobytes()
                    parities[i] = np.packbits(np.bincount((distinct % PLACES).astype(np.int64), minlength=PLACES) & 1).tobytes()
            yield pa.RecordBatch.from_arrays([rows.column("id"), pa.array(n), pa.array(sets, pa.binary()), pa.array(signatures, pa.binary()), pa.array(parities, pa.binary())], ["id", "n_shingles", "set_hash", "signature", "parity"])

    return documents.mapInArrow(compute, f"id {kind}, n_shingles long, set_hash binary, signature binary, parity binary")


def _keys(classes: DataFrame) -> DataFrame:
    """``key``, ``chunk`` and ``id``: each class under each chunk with each of its symbols left out."""
    kind = classes.schema["id"].dataType.simpleString()

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            if not rows.num_rows:
                continue
            signature = np.frombuffer(b"".join(rows.column("signature").to_pylist()), np.uint16).reshape(-1, SYMBOLS).astype(np.uint64)
            keys = np.zeros((SYMBOLS, rows.num_rows), np.uint64)
            for low, high in zip(_BOUNDS[:-1], _BOUNDS[1:], strict=True):
                for left_out in range(low, high):
                    key = np.full(rows.num_rows, left_out, np.uint64)
                    for symbol in range(low, high):
                        if symbol != left_out:
                            key = mix(key * BASE + signature[:, symbol])
                    keys[left_out] = key
            chunk = np.repeat(np.searchsorted(_BOUNDS, np.arange(SYMBOLS), "right"), rows.num_rows)
            ids = rows.column("id").take(pa.array(np.tile(np.arange(rows.num_rows), SYMBOLS)))
            yield pa.RecordBatch.from_arrays([pa.array(keys.ravel().view(np.int64)), pa.array(chunk.astype(np.int8)), ids], ["key", "chunk", "id"])

    return classes.select("id", "signature").mapInArrow(file, f"key long, chunk byte, id {kind}")


def _traits(classes: pa.StructArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Signatures, parities and sizes of shingle sets."""
    signature = np.frombuffer(b"".join(classes.field("signature").to_pylist()), np.uint16).reshape(-1, SYMBOLS)
    parity = np.frombuffer(b"".join(classes.field("parity").to_pylist()), np.uint64).reshape(-1, PLACES // 64)
    return signature, parity, classes.field("n_shingles").to_numpy()


def _can_link(parity: np.ndarray, other_parity: np.ndarray, size: np.ndarray, other_size: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets are similar enough if they differ in no more shingles than parities and sizes tell."""
    differ = np.maximum(np.bitwise_count(parity ^ other_parity).sum(axis=1, dtype=np.int64), abs(size - other_size))
    return 100 * (size + other_size - differ) >= percent * (size + other_size + differ)


def _near(pairs: DataFrame, traits: DataFrame, percent: int) -> DataFrame:
    """The pairs whose signatures are at most ``DISTANCE`` symbols apart and that can be links."""
    both = pairs.join(traits.toDF("low", "of_low"), "low").join(traits.toDF("high", "of_high"), "high")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            (low, low_parity, low_size), (high, high_parity, high_size) = (_traits(rows.column(c)) for c in ("of_low", "of_high"))
            near = ((low != high).sum(axis=1) <= DISTANCE) & _can_link(low_parity, high_parity, low_size, high_size, percent)
            yield pa.RecordBatch.from_arrays([rows.column(c).filter(pa.array(near)) for c in ("low", "high")], ["low", "high"])

    kind = pairs.schema["low"].dataType.simpleString()
    return both.select("low", "high", "of_low", "of_high").mapInArrow(compare, f"low {kind}, high {kind}")


def _confirmed(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    both = pairs.join(texts.toDF("high", "of_high"), "high").join(texts.toDF("low", "of_low"), "low")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, known = None, None
        for batch in batches:
            for rows, data, offsets in text_slices([batch], "of_high"):
                value, owner = shingles(data, offsets, width)
                edge = np.searchsorted(owner, np.arange(rows.num_rows + 1))
                linked = []
                for i, text in enumerate(rows.column("of_low")):
                    low = rows.column("low")[i]
                    if low != last:
                        raw = np.frombuffer(text.as_buffer(), np.uint8)
                        last, known = low, np.unique(shingles(raw, np.array([0, len(raw)]), width)[0])
                    own = np.unique(value[edge[i] : edge[i + 1]])
                    common = len(np.intersect1d(own, known, assume_unique=True))
                    linked.append(100 * common >= percent * (len(own) + len(known) - common))
                yield pa.RecordBatch.from_arrays([rows.column(c).filter(pa.array(linked, pa.bool_())) for c in ("low", "high")], ["low", "high"])

    kind = pairs.schema["low"].dataType.simpleString()
    return both.select("low", "high", "of_low", "of_high").mapInArrow(compare, f"low {kind}, high {kind}")


def _across(members: DataFrame) -> DataFrame:
    """Pairs of one bucket that are in different components."""
    one, other = (members.select("key", F.col("id").alias(name), F.col("component").alias(f"of_{name}")) for name in "ab")
    return one.join(other, "key").where("of_a < of_b").select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high"))


def _across_crowded(members: DataFrame, traits: DataFrame, stager: Stager, percent: int) -> DataFrame:
    """Pairs of one bucket that are in different components, at most ``DISTANCE`` symbols apart and can be links.

    Blocks of members outside the bucket's largest component meet all its blocks. A pair that shares
    several chunks is given for the first one.
    """
    kind = members.schema["id"].dataType.simpleString()
    counts = members.groupBy("key", "component").count()
    largest = counts.groupBy("key").agg(F.max(F.struct("count", "component")).alias("most"), F.sum("count").alias("size"))
    inside = F.col("component") == F.col("most.component")
    blocks = F.ceil(F.when(inside, F.col("most.count")).otherwise(F.col("size") - F.col("most.count")) / BLOCK)
    dealt = members.join(largest, "key").select("key", "chunk", "id", "component", inside.alias("inside"), F.pmod(F.xxhash64("id"), blocks).alias("block"))
    one = dealt.join(traits, "id").groupBy("key", "chunk", "inside", "block").agg(F.collect_list(F.struct("id", "component", "traits")).alias("rows"))
    one = stager.stage(one, "blocks")
    other = one.select("key", F.col("inside").alias("other_inside"), F.col("block").alias("other_block"), F.col("rows").alias("others"))
    both = one.where("not inside").join(other, "key").where("other_inside or block <= other_block").select("chunk", "rows", "others")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, chunk in enumerate(batch.column("chunk").to_pylist()):
                one, other = (batch.column(c)[i].values for c in ("rows", "others"))
                (x, x_parity, x_size), (y, y_parity, y_size) = (_traits(block.field("traits")) for block in (one, other))
                of_one, of_other = (block.field("component").to_numpy(zero_copy_only=False) for block in (one, other))
                found, errors = of_one[:, None] != of_other, np.zeros((len(x), len(y)), np.uint8)
                for k, (low, high) in enumerate(zip(_BOUNDS[:-1], _BOUNDS[1:], strict=True), 1):
                    own = np.zeros_like(errors)
                    for symbol in range(low, high):
                        own += x[:, symbol, None] != y[:, symbol]
                    errors += own
                    if k < chunk:
                        found &= own > 1
                left, right = np.nonzero(found & (errors <= DISTANCE))
                can = _can_link(x_parity[left], y_parity[right], x_size[left], y_size[right], percent)
                yield pa.RecordBatch.from_arrays([one.field("id").take(pa.array(left[can])), other.field("id").take(pa.array(right[can]))], ["a", "b"])

    return both.mapInArrow(compare, f"a {kind}, b {kind}").select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high"))


def group_near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80, id_column: str = "doc_id") -> DataFrame:
    """Group documents that are linked by a shingle similarity of ``percent`` or more.

    Returns the id with ``n_shingles`` (distinct runs of ``width`` words), ``component_id`` (the
    smallest id reachable over links) and ``kept`` (whether that is the document itself). A text
    with fewer words is one shingle; null texts and those without a word are linked with nothing,
    nor are rows without an id, which are kept. Repeated rows each have a row in the result. Other
    columns are ignored.
    """
    stager = Stager(documents.sparkSession)
    rows = documents.select(documents[id_column].alias("id"), documents["text"])
    sketches = stager.stage(sketch(rows, width), "sketches")
    classes = stager.stage(
        sketches.where("n_shingles > 0 and id is not null").groupBy("set_hash").agg(F.min(F.struct("id", "signature", "parity", "n_shingles")).alias("one")).select("set_hash", "one.*"),
        "classes",
    )
    traits = classes.select("id", F.struct("signature", "parity", "n_shingles").alias("traits"))
    keys = _keys(classes)
    # Written first, so that both sides of the join are plain exchanges, whose hot keys Spark can split.
    buckets = stager.stage(keys.groupBy("key").agg(F.min("id").alias("hub"), F.max("id").alias("last")).where("hub < last").select("key", "hub"), "buckets")
    members = stager.stage(keys.join(buckets, "key"), "members")

    near = stager.stage(_near(members.where("hub < id").select(F.col("hub").alias("low"), F.col("id").alias("high")).distinct(), traits, percent), "near_hubs")
    texts = stager.stage(rows.join(members.select("id").distinct(), "id", "left_semi"), "texts")
    links = stager.stage(_confirmed(near, texts, width, percent), "hub_links")
    found = connected_components(links, stager, "hub_components")

    placed = members.join(found.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    split = placed.groupBy("key").agg(F.min("component").alias("least"), F.max("component").alias("most"), F.count("*").alias("size")).where("least < most").select("key", "size")
    apart = stager.stage(placed.join(split, "key").select("key", "chunk", "id", "component", "size"), "apart")
    crowded = apart.where(F.col("size") > CROWDED).select("key", "chunk", "id", "component")
    pairs = _near(_across(apart.where(F.col("size") <= CROWDED)).distinct(), traits, percent).unionByName(_across_crowded(crowded, traits, stager, percent)).distinct()
    more = stager.stage(pairs.join(near, ["low", "high"], "left_anti"), "near_others")
    links = links.unionByName(_confirmed(more, texts, width, percent))
    found = connected_components(links, stager).withColumnRenamed("node", "id")

    of_class = classes.join(found, "id", "left").select("set_hash", F.coalesce("component", "id").alias("component"))
    out = sketches.select("id", "n_shingles", F.when(F.col("id").isNotNull(), F.col("set_hash")).alias("set_hash")).join(of_class, "set_hash", "left")
    component = F.coalesce("component", "id")
    return out.select(F.col("id").alias(id_column), "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))
