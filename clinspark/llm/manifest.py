"""Merkle manifest of a dataset: one root digest, and for every row a proof that it belongs to it.

Each source is a tree of its own whose leaves ascend by id; the roots of the sources form the top
tree. A leaf's place is a rank query on bitmaps: the ids of a source are bits in 64-bit words, which
tasks build for their own rows and the shuffle merges by OR. Only words with a bit are stored.
Directories of their popcounts tell how many ids lie before a word; the lower bits of the word give
the rest. So no leaf is sorted. Places then key slot arrays of up to ``3 ** LEVELS`` nodes, in which
several levels are reduced at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinspark.operators.keys import dense_number
from clinspark.session import Stager

FAN_OUT = 3
LEVELS = 5
SLOTS = FAN_OUT**LEVELS

WORD_BITS = 6
# A directory entry covers this many bits of the level below; one window holds at most DIRECTORY entries.
STEP_BITS = 10
DIRECTORY = 1 << 16

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_LOW = f"cast(doc_id & {(1 << WORD_BITS) - 1} as int)"
_STEPS = "array<struct<left: string, right: string>>"


def row_digest(fields: tuple[str, ...]) -> Column:
    """SHA-256 of a row's fields, each as its length in bytes, a colon and its value, or ``-`` for NULL."""
    texts = [F.col(f).cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def leaves_of(rows: DataFrame, fields: tuple[str, ...] = FIELDS) -> DataFrame:
    """(branch, doc_id, leaf): one leaf for each id of a source. ``branch`` is a key that sorts as the source does, NULL first."""
    branch = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    each = rows.where(F.col("doc_id").isNotNull()).select(branch.alias("branch"), F.col("doc_id").cast("long").alias("doc_id"), row_digest(fields).alias("digest"))
    held = each.groupBy("branch", "doc_id").agg(F.count("*").alias("n"), F.array_sort(F.collect_set("digest")).alias("digests"))
    several = F.sha2(F.concat(F.col("n").cast("string"), F.array_join("digests", "")), 256)
    return held.select("branch", "doc_id", F.when(F.col("n") == 1, F.col("digests")[0]).otherwise(several).alias("leaf"))


def _with_before(counts: DataFrame, entries: int) -> DataFrame:
    """Adds ``before``, the sum of ``held`` over earlier ``entry`` values of the branch; at most ``entries`` of them per branch."""

    def earlier(*keys: str) -> Column:
        return F.coalesce(F.sum("held").over(Window.partitionBy(*keys).orderBy("entry").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    if entries <= DIRECTORY:
        return counts.withColumn("before", earlier("branch"))
    counts = counts.withColumn("above", F.shiftright("entry", STEP_BITS))
    upper = counts.groupBy("branch", F.col("above").alias("entry")).agg(F.sum("held").alias("held"))
    upper = _with_before(upper, (entries >> STEP_BITS) + 2).select("branch", F.col("entry").alias("above"), F.col("before").alias("before_above"))
    inner = counts.withColumn("inner", earlier("branch", "above")).join(upper, ["branch", "above"])
    return inner.withColumn("before", F.col("before_above") + F.col("inner")).drop("above", "before_above", "inner")


def rank_index(ids: DataFrame) -> DataFrame:
    """Bitmaps of ids (``branch``, ``doc_id``) with their popcount directory.

    One row for each word of 64 ids that holds any: ``bits``, and ``before``, how many ids of the
    branch lie in earlier words.
    """
    low, high = ids.agg(F.min("doc_id"), F.max("doc_id")).first()
    words = ids.groupBy("branch", F.shiftright("doc_id", WORD_BITS).alias("entry")).agg(F.bit_or(F.expr(f"shiftleft(1L, {_LOW})")).alias("bits"))
    entries = ((high or 0) >> WORD_BITS) - ((low or 0) >> WORD_BITS) + 1
    return _with_before(words.withColumn("held", F.bit_count("bits").cast("long")), entries).select("branch", F.col("entry").alias("word"), "bits", "before")


def leaf_places(leaves: DataFrame, index: DataFrame) -> DataFrame:
    """Adds ``place``, from 0: the ids before a leaf's word and those on the word's lower bits."""
    placed = leaves.withColumn("word", F.shiftright("doc_id", WORD_BITS)).join(index, ["branch", "word"])
    lower = F.bit_count(F.expr(f"bits & ~shiftleft(-1L, {_LOW})"))
    return placed.withColumn("place", F.col("before") + lower).drop("word", "bits", "before")


# Levels of a slot array from the lowest up: every three nodes become their digest.
_TREE = f"""
aggregate(slice(sequence(1, {LEVELS}), 1, levels), array(nodes), (tree, level) -> concat(tree, array(
  transform(sequence(0, cast((size(element_at(tree, -1)) - 1) div {FAN_OUT} as int)), run ->
    sha2(array_join(slice(element_at(tree, -1), run * {FAN_OUT} + 1, {FAN_OUT}), ''), 256)))))
"""

# What stands left and right of a slot's node in its run of three, then of the node above it, and so on.
_SIBLINGS = f"""
transform(slice(sequence(0, {LEVELS - 1}), 1, levels), level ->
  transform(array(cast(floor(claim.slot / power({FAN_OUT}, level)) as int)), own -> struct(
    array_join(slice(tree[level], own - own % {FAN_OUT} + 1, own % {FAN_OUT}), '') as left,
    array_join(slice(tree[level], own + 2, {FAN_OUT - 1} - own % {FAN_OUT}), '') as right))[0])
"""


class MerkleTrees:
    """A tree for each ``branch`` over nodes (``branch``, ``place`` from 0, ``node``).

    Each pass reduces slot arrays by up to ``LEVELS`` levels and writes them; passes go on until
    every tree has one node.
    """

    def __init__(self, nodes: DataFrame, stager: Stager, name: str):
        sizes = nodes.groupBy("branch").agg(F.count("*").alias("n"))
        at, self.passes = nodes, []
        while True:
            self.passes.append(self._reduce(at, sizes, stager, f"{name}_{len(self.passes)}"))
            at = self.passes[-1].select("branch", F.col("part").alias("place"), F.element_at("tree", -1)[0].alias("node"))
            if sizes.where(F.col("n") > SLOTS).isEmpty():
                break
            sizes = sizes.withColumn("n", F.ceil(F.col("n") / SLOTS))
        self.roots = at.select("branch", F.col("node").alias("root"))

    @staticmethod
    def _reduce(nodes: DataFrame, sizes: DataFrame, stager: Stager, name: str) -> DataFrame:
        slots = F.array_sort(F.collect_list(F.struct((F.col("place") % SLOTS).alias("slot"), "node")))
        parts = nodes.groupBy("branch", F.floor(F.col("place") / SLOTS).alias("part")).agg(slots["node"].alias("nodes"))
        levels = sum(((F.col("n") > FAN_OUT**i).cast("int") for i in range(LEVELS)), F.lit(0))
        return stager.stage(parts.join(sizes.select("branch", levels.alias("levels")), "branch").select("branch", "part", "levels", F.expr(_TREE).alias("tree")), name)

    def proofs(self, claims: DataFrame, above: DataFrame | None = None) -> DataFrame:
        """Siblings up to the root for ``claims`` (``branch``, ``place``, ``row``), as ``proof``.

        ``above`` (``branch``, ``upper``) has what follows over the roots, if anything does. Returns
        ``branch``, ``place``, ``row`` and ``proof``: one (left, right) for each level.
        """
        upper = self.roots.select("branch", F.expr(f"cast(array() as {_STEPS})").alias("upper")) if above is None else above
        upper = upper.select("branch", F.lit(0).cast("long").alias("part"), "upper")
        for held in reversed(self.passes):
            parts = held.join(upper, ["branch", "part"])
            if held is self.passes[0]:
                asked = F.collect_list(F.struct((F.col("place") % SLOTS).cast("int").alias("slot"), "row"))
                parts = parts.join(claims.groupBy("branch", F.floor(F.col("place") / SLOTS).alias("part")).agg(asked.alias("claims")), ["branch", "part"])
            else:
                parts = parts.withColumn("claims", F.expr("transform(tree[0], (node, slot) -> struct(slot as slot, node as row))"))
            each = F.explode(F.expr(f"transform(claims, claim -> struct(claim.slot as slot, claim.row as row, {_SIBLINGS} as steps))"))
            found = parts.select("branch", "part", "upper", each.alias("c"))
            found = found.select("branch", (F.col("part") * SLOTS + F.col("c.slot")).alias("place"), "c.row", F.concat("c.steps", "upper").alias("proof"))
            upper = found.select("branch", F.col("place").alias("part"), F.col("proof").alias("upper"))
        return found


class Manifest:
    """The manifest of ``rows``, which have ``doc_id``, ``source`` and the other ``fields``.

    A leaf is the digest of a row's fields. If several rows of a source have one id, their leaf is
    the digest of their number and their sorted digests. Rows without an id are not part of it.
    ``root`` is None without rows. Other columns are ignored.
    """

    def __init__(self, rows: DataFrame, fields: tuple[str, ...] = FIELDS, stager: Stager | None = None):
        self.fields, stager = fields, stager or Stager(rows.sparkSession)
        leaves = stager.stage(leaves_of(rows, fields), "leaves")
        self.leaves = stager.stage(leaf_places(leaves, rank_index(leaves)), "places")
        self.trees = MerkleTrees(self.leaves.withColumnRenamed("leaf", "node"), stager, "tree")
        ranked = dense_number(self.trees.roots, ["branch"], "n", stager=stager, name="subroots")
        self.subroots = ranked.select(F.lit("").alias("branch"), (F.col("n") - 1).alias("place"), F.col("root").alias("node"), F.struct("branch", "root").alias("row"))
        self.top = MerkleTrees(self.subroots.drop("row"), stager, "top")
        first = self.top.roots.first()
        self.root = first and first["root"]

    def verify(self, rows: DataFrame) -> DataFrame:
        """Check ``rows`` as they are now against the root, by the proofs of the manifest.

        Returns for each leaf ``doc_id``, ``leaf``, ``subroot``, ``root``, ``proof_sha256`` (digest
        of all siblings, from the leaf up and left to right), ``folded_root`` (the root that follows
        from the row as it is now) and ``verified``. A row that is gone, or has another source or id
        now, has no ``folded_root`` and isn't verified; rows that came later are not returned.
        """
        now = leaves_of(rows, self.fields).withColumnRenamed("leaf", "now")
        claims = self.leaves.join(now, ["branch", "doc_id"], "left").select("branch", "place", F.struct("doc_id", "leaf", "now").alias("row"))
        over = self.top.proofs(self.subroots.select("branch", "place", "row")).select("row.branch", F.col("proof").alias("upper"))
        found = self.trees.proofs(claims, over).join(self.trees.roots.withColumnRenamed("root", "subroot"), "branch")
        siblings = F.expr("sha2(array_join(transform(proof, s -> concat(s.left, s.right)), ''), 256)")
        folded = F.expr("aggregate(proof, row.now, (node, s) -> sha2(concat(s.left, node, s.right), 256))")
        out = found.select("row.doc_id", "row.leaf", "subroot", F.lit(self.root).alias("root"), siblings.alias("proof_sha256"), folded.alias("folded_root"))
        return out.withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
