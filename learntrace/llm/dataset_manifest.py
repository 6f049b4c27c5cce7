"""Merkle manifest of a document table: one root digest and a proof for every row.

Each row is a leaf, the digest of its fields. The leaves of a language stand in the order of
``doc_id``, and every run of eight neighbours becomes one digest of the next level, until one
is left. The digests of the languages are joined in the same way into the root, which changes
with any row.

The place of a leaf comes from bitmaps. The ids of a language are set as bits in words of 64,
of which only those in use are kept, and a directory holds how many ids come before each word.
A leaf's place is that number plus the bits set before its own, so leaves are never sorted and
every key of the shuffles holds a bounded number of rows.

Defined results for odd rows: a null field counts as ``-``; rows without ``doc_id`` come first
in their language; rows that share language and id stand next to each other, ordered by leaf;
texts may have any length; an empty table gives an empty result. Columns named in ``keep`` may
have any name, and must be of types that can be ordered.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learntrace.operators.ordering import number_within
from learntrace.session import materialize

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
RUN_BITS = 3  # eight digests make one of the next level
WORD_BITS = 6  # ids in one word of a bitmap
DIRECTORY_BITS = 15  # words, or parts of the directory, under one entry of the next level
DIRECTORY_LEVELS = 3  # enough for all 64-bit ids


def digest(text: Column) -> Column:
    """Lowercase hex SHA-256."""
    return F.sha2(text, 256)


def leaf_digest(fields: list[Column]) -> Column:
    """Digest of a row: each field as its length in bytes, a colon and the value, or ``-`` if null."""
    texts = [f.cast("string") for f in fields]
    return digest(F.concat(*[
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
        for t in texts]))


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to, given the digests beside its path."""
    return F.aggregate(proof, leaf, lambda d, step: digest(F.concat(step["left"], d, step["right"])))


def proof_text(proof: Column) -> Column:
    """All digests of a proof in one text, level by level and from left to right."""
    return F.array_join(F.transform(proof, lambda s: F.concat(s["left"], s["right"])), "")


def counts_before(counts: DataFrame, levels: int = DIRECTORY_LEVELS) -> DataFrame:
    """Add ``before``: the sum of ``n`` over smaller ``word`` of the same ``tree``.

    ``counts`` has one row per ``(tree, word)``. Sums run inside parts of 2^15 words; the parts'
    totals are summed in the same way one level up.
    """
    part = F.shiftright("word", DIRECTORY_BITS) if levels else F.lit(0).cast("long")
    cut = counts.withColumn("part", part)
    earlier = Window.partitionBy("tree", "part").orderBy("word").rowsBetween(
        Window.unboundedPreceding, -1)
    inside = cut.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    if not levels:
        return inside.drop("part")
    totals = cut.groupBy("tree", F.col("part").alias("word")).agg(F.sum("n").alias("n"))
    offsets = counts_before(totals, levels - 1).select(
        "tree", F.col("word").alias("part"), F.col("before").alias("offset"))
    return (inside.join(offsets, ["tree", "part"])
            .withColumn("before", F.col("before") + F.col("offset")).drop("part", "offset"))


def place_leaves(leaves: DataFrame) -> DataFrame:
    """Add ``place``, the leaf's 0-based position in its tree; needs ``tree, id, digest``."""
    first = -(1 << (63 - WORD_BITS)) - 1  # before the word of any id
    rows = leaves.withColumn("word", F.coalesce(F.shiftright("id", WORD_BITS), F.lit(first)))
    bit = F.expr("shiftleft(1L, cast(id & 63 as int))")
    words = rows.groupBy("tree", "word").agg(
        F.coalesce(F.bit_or(bit), F.lit(0).cast("long")).alias("bits"), F.count("*").alias("n"))
    words = materialize(words, "id-bitmaps")
    repeated = F.col("n") > F.bit_count("bits")
    found = rows.join(counts_before(words), ["tree", "word"])
    smaller = F.bit_count(F.expr("bits & ~shiftleft(-1L, cast(id & 63 as int))"))
    columns = [*leaves.columns, "place"]
    placed = found.where(~repeated).withColumn("place", F.col("before") + smaller).select(columns)
    if words.where(repeated).isEmpty():
        return placed
    inside = number_within(found.where(repeated), ["tree", "word"], ["id", "digest"], "inside")
    return placed.unionByName(
        inside.withColumn("place", F.col("before") + F.col("inside")).select(columns))


def build_levels(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Join digests by eights until each tree has one.

    Takes ``tree, place, digest`` and any further columns; places have no gaps. Returns the runs
    of every level, and the last digest of each tree as ``tree, level, digest``.
    """
    levels, tops = [], []
    while True:
        node = F.struct("place", *[c for c in nodes.columns if c not in ("tree", "place")])
        runs = nodes.groupBy("tree", F.shiftright("place", RUN_BITS).alias("parent")).agg(
            F.array_sort(F.collect_list(node)).alias("run"))
        # Without gaps, a first run of one node is a whole tree.
        runs = materialize(runs.withColumn("whole", (F.col("parent") == 0) & (F.size("run") == 1)),
                           "merkle-level")
        tops.append(runs.where("whole").select(
            "tree", F.lit(len(levels)).alias("level"), F.col("run")[0]["digest"].alias("digest")))
        levels.append(runs)
        joined = runs.where("not whole")
        if joined.isEmpty():
            return levels, reduce(DataFrame.unionByName, tops)
        nodes = joined.select("tree", F.col("parent").alias("place"),
                              digest(F.array_join("run.digest", "")).alias("digest"))


def prove(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Hand each tree's ``top`` and ``proof`` down to its leaves, adding the digests beside the path.

    ``tops`` has ``tree, level, top, proof``. Returns ``node, top, proof`` for each leaf.
    """
    above = None
    for level, runs in reversed(list(enumerate(levels))):
        here = tops.where(F.col("level") == level).select(
            "tree", F.lit(0).cast("long").alias("parent"), "top", "proof")
        above = here if above is None else above.unionByName(here)
        nodes = runs.join(above, ["tree", "parent"]).select("*", F.posexplode("run").alias("i", "node"))
        step = F.struct(F.array_join(F.slice("run.digest", F.lit(1), F.col("i")), "").alias("left"),
                        F.array_join(F.slice("run.digest", F.col("i") + 2, F.size("run")), "")
                        .alias("right"))
        nodes = nodes.select("tree", "node", "top", F.when(F.col("whole"), F.col("proof"))
                             .otherwise(F.concat(F.array(step), F.col("proof"))).alias("proof"))
        above = nodes.select("tree", F.col("node.place").alias("parent"), "top", "proof")
    return nodes


def document_proofs(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The manifest of ``docs`` as one row per document.

    Returns ``doc_id``, the columns ``keep``, then ``leaf``, ``subroot`` (of the language),
    ``root`` and ``proof``: per level the digests left and right of the path.
    """
    keep = keep or []
    row = F.struct(*[docs[f"`{c}`"] for c in ["doc_id", *keep]])
    leaves = materialize(docs.select(
        # The sign keeps the order of names and tells an empty one from null.
        F.coalesce(F.concat(F.lit("+"), docs["lang"]), F.lit("")).alias("tree"),
        docs["doc_id"].cast("long").alias("id"),
        leaf_digest([docs[c] for c in FIELDS]).alias("digest"), row.alias("row")), "leaves")
    levels, subroots = build_levels(place_leaves(leaves).select("tree", "place", "digest", "row"))
    trees = number_within(subroots.withColumn("all", F.lit("")), "all", ["tree"], "place")
    top_levels, roots = build_levels(trees.select(
        F.col("all").alias("tree"), "place", "digest", F.struct("tree", "level").alias("row")))
    nothing = F.array().cast("array<struct<left:string,right:string>>")
    tops = prove(top_levels, roots.select("tree", "level", F.col("digest").alias("top"),
                                          nothing.alias("proof")))
    tops = tops.select("node.row.tree", "node.row.level", "proof", F.struct(
        F.col("node.digest").alias("subroot"), F.col("top").alias("root")).alias("top"))
    return prove(levels, tops).select("node.row.*", F.col("node.digest").alias("leaf"), "top.subroot",
                                      "top.root", "proof")
