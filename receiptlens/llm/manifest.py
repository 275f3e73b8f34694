"""A Merkle manifest of the documents: one root digest, and a short proof for every document.

Each document is a leaf digest.  The leaves of a language stand in order of
``doc_id``; every eight neighbours are hashed into a parent until one node is
left, and the languages' nodes are hashed into the root in the same way.  Whoever
knows the root can check a copy of a document with its proof alone.

The trees are kept as records from a digest to its children's digests.  Proofs are
read from the root downwards: a leaf's rank, written in base eight, says which
child to take on every level, and the children not taken are its proof.  Leaves
that share a way share its lookups, so the root is looked up once, not once per document.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from receiptlens.llm.tables import stored

#: Children of a node.
FAN_OUT = 8
#: Characters of a digest: SHA-256 in lower-case hexadecimal.
DIGEST = 64
#: Columns that a leaf covers.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: The digests beside a way, level by level: those before the child taken and those after it.
SIBLINGS = "array<struct<before: string, after: string>>"


def _hash(text: Column) -> Column:
    return F.sha2(text, 256)


def leaf_digest() -> Column:
    """Digest of a document's fields, each with its length in bytes; ``-`` stands for null."""
    values = [F.col(name).cast("string") for name in FIELDS]
    stated = [F.concat(F.octet_length(v).cast("string"), F.lit(":"), v) for v in values]
    return _hash(F.concat(*[F.coalesce(s, F.lit("-")) for s in stated]))


def ranked(leaves: DataFrame, order: list[str]) -> DataFrame:
    """``leaves`` with their 0-based ``rank`` by ``order`` inside their ``tree``, as a stored table.

    Rows are sorted over range partitions, so a tree of any size spreads over many
    tasks.  A rank is the row's place in its partition after the tree's rows in earlier ones.
    """
    place = F.monotonically_increasing_id()
    in_order = leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    rows = stored(in_order.withColumn("_place", place).withColumn("_part", F.shiftright(place, 33)), "in_order")
    shares = rows.groupBy("tree", "_part").agg(F.count(F.lit(1)).alias("_rows"), F.min("_place").alias("_first"))
    earlier = F.sum("_rows").over(Window.partitionBy("tree").orderBy("_part")) - F.col("_rows")
    starts = shares.select("tree", "_part", (earlier - F.col("_first")).alias("_start"))
    numbered = rows.join(starts, ["tree", "_part"]).withColumn("rank", F.col("_start") + F.col("_place"))
    return numbered.drop("_place", "_part", "_start")


@dataclass
class Records:
    """Hashed trees: per height, nodes (``digest``, ``children``) and tops (``tree``, ``digest``), if any."""

    nodes: list[DataFrame]
    tops: list[DataFrame | None]

    def all_tops(self) -> DataFrame:
        return reduce(DataFrame.unionByName, filter(None, self.tops))


def hashed(leaves: DataFrame) -> Records:
    """Hash the leaves (``tree``, ``rank``, ``digest``) of every tree up to its top.

    A level holds an eighth of the nodes below it.  A tree's only leaf is its top.
    """
    last = leaves.agg(F.max("rank")).first()[0] or 0
    nodes, tops = [], []
    level = leaves.select("tree", "rank", "digest")
    while True:
        run = F.array_sort(F.collect_list(F.struct("rank", "digest")))
        parents = (
            level.groupBy("tree", F.floor(F.col("rank") / FAN_OUT).alias("rank"))
            .agg(F.array_join(run["digest"], "").alias("children"))
            # Only a tree with a single node left has a first run of one.
            .withColumn("top", (F.col("rank") == 0) & (F.length("children") == DIGEST))
            .withColumn("digest", F.when(F.col("top"), F.col("children")).otherwise(_hash(F.col("children"))))
        )
        parents = stored(parents, f"height_{len(tops)}")
        found = parents.where("top").select("tree", "digest")
        level = parents.where("not top")
        if not last:
            return Records(nodes, [*tops, found])
        tops.append(None if found.isEmpty() else found)
        nodes.append(level.select("digest", "children").dropDuplicates(["digest"]))
        last //= FAN_OUT


def descended(records: Records, leaves: DataFrame, above: DataFrame) -> DataFrame:
    """Ways from the tops to ``leaves`` (``tree``, ``rank`` and any other columns).

    Adds each leaf's ``digest``, the ``top`` of its tree and the ``siblings`` beside the way,
    root first, after those that ``above`` (``tree``, ``siblings``) has for the tree.
    """
    ways = None
    for height in range(len(records.tops) - 1, -1, -1):
        asked = leaves
        if height:
            asked = leaves.select("tree", F.floor(F.col("rank") / FAN_OUT**height).alias("rank")).distinct()
        reached = []
        if records.tops[height] is not None:
            tops = records.tops[height].join(above, "tree").withColumn("top", F.col("digest"))
            reached.append(asked.where("rank = 0").join(tops, "tree"))
        if ways is not None:
            reached.append(_children_taken(ways.join(records.nodes[height], "digest"), asked))
        ways = reduce(DataFrame.unionByName, reached)
        if height:
            ways = stored(ways, f"ways_{height}")
    return ways


def _children_taken(ways: DataFrame, asked: DataFrame) -> DataFrame:
    """Ways one level further down: to the ``asked`` children, with the siblings that they leave."""
    parents = ways.select("tree", F.col("rank").alias("_parent"), "children", "top", F.col("siblings").alias("_above"))
    first = F.pmod("rank", F.lit(FAN_OUT)).cast("int") * DIGEST
    beside = F.struct(
        F.substring("children", F.lit(1), first).alias("before"),
        F.substring("children", first + DIGEST + 1, F.lit(FAN_OUT * DIGEST)).alias("after"),
    )
    return (
        asked.withColumn("_parent", F.floor(F.col("rank") / FAN_OUT))
        .join(parents, ["tree", "_parent"])
        .withColumn("digest", F.substring("children", first + 1, F.lit(DIGEST)))
        .withColumn("siblings", F.concat("_above", F.array(beside)))
        .drop("_parent", "children", "_above")
    )


def _copies(docs: DataFrame, leaf: str) -> DataFrame:
    """Leaf digests by ``_id``, repeated ids numbered by ``_copy``."""
    same = Window.partitionBy("_id").orderBy(leaf)
    ids = docs.withColumn("_id", F.coalesce(F.col("doc_id").cast("string"), F.lit("-")))
    return ids.withColumn("_copy", F.row_number().over(same))


@dataclass
class Manifest:
    """Ranked leaves, the trees of the languages and the tree above them."""

    leaves: DataFrame
    trees: Records
    languages: DataFrame
    crown: Records

    def root(self) -> str | None:
        """The digest that stands for all documents; None without any."""
        top = self.crown.all_tops().first()
        return top and top["digest"]

    def check(self, docs: DataFrame) -> DataFrame:
        """Check copies of documents, found by ``doc_id``, against the manifest.

        Returns ``doc_id``, ``leaf``, ``subroot`` and ``root`` as the manifest has them, the
        ``proof`` (siblings from the leaf upwards), ``folded_root`` (the copy hashed with its
        proof up to a root) and ``verified``, true if that is the root.  Documents that
        the manifest lacks are left out.  Copies under one id are matched in order of their digests.
        """
        copies = _copies(docs.select("doc_id", leaf_digest().alias("copy")), "copy").select("_id", "_copy", "copy")
        asked = stored(_copies(self.leaves, "digest").drop("digest").join(copies, ["_id", "_copy"]), "asked")
        none = self.languages.select("tree").distinct().withColumn("siblings", F.array().cast(SIBLINGS))
        above = descended(self.crown, self.languages, none).select(F.col("language").alias("tree"), "siblings")
        above = stored(above, "above_languages")
        proof = F.reverse("siblings")
        folded = F.aggregate(proof, F.col("copy"), lambda node, s: _hash(F.concat(s["before"], node, s["after"])))
        return (
            descended(self.trees, asked, above)
            .select(
                "doc_id",
                F.col("digest").alias("leaf"),
                F.col("top").alias("subroot"),
                F.lit(self.root()).alias("root"),
                proof.alias("proof"),
                folded.alias("folded_root"),
            )
            .withColumn("verified", F.col("folded_root") == F.col("root"))
        )


def build(docs: DataFrame) -> Manifest:
    """The manifest of a ``documents`` table.

    Null languages form a tree of their own before all others, and null ids stand first.
    Repeated rows are leaves of their own.  An empty table has no root.
    """
    # The mark keeps a null language apart from an empty one and sorts it first.
    tree = F.coalesce(F.concat(F.lit("="), F.col("lang")), F.lit(""))
    leaves = ranked(docs.select("doc_id", tree.alias("tree"), leaf_digest().alias("digest")), ["doc_id", "digest"])
    trees = hashed(leaves)
    tops = trees.all_tops().select(F.lit("").alias("tree"), F.col("tree").alias("language"), "digest")
    languages = ranked(tops, ["language"])
    return Manifest(leaves, trees, languages.select("tree", "rank", "language"), hashed(languages))


def proof_digest(proof: str = "proof") -> Column:
    """One digest for a whole proof: that of its siblings, from left to right and leaf to root."""
    return _hash(F.array_join(F.transform(proof, lambda s: F.concat(s["before"], s["after"])), ""))
