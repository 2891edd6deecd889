"""Merkle manifest of a dataset: one root digest for all documents, and a proof for each.

The documents of a source are the leaves of a tree in which up to ``FAN``
consecutive nodes have one parent; the roots of the sources are the leaves of a
last tree above them. A proof lists, level by level, the digests left and right of
the node on the way to the root. Whoever knows the root can check a document with
its proof alone.

Proofs are built by pointer jumping. Every node first knows its siblings, the way
to its parent. Joining nodes with the nodes they have reached doubles the distance
and appends one way to the other, so a tree of *h* levels takes about log2(*h*)
joins. After each join only the nodes that a later one can reach are kept.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aqualedger.llm.places import placed
from aqualedger.sources.shared import written

FAN = 3
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(**changed: Column) -> Column:
    """SHA-256 of a document: each field as its number of UTF-8 bytes, a colon and its text, or ``-`` if null.

    ``changed`` names fields whose value is another column than the one of that name.
    """
    values = [changed.get(name, F.col(name)).cast("string") for name in FIELDS]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values)), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root digest that ``leaf`` leads to by ``proof``; equal to the manifest's root if the document is unchanged."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all sibling digests of ``proof``, in order."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def manifest(docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Leaf digest and proof of every row of ``docs`` (``doc_id``, ``source``, ``lang``, ``n_chars``, ``text``).

    Leaves ascend by ``doc_id``, nulls first and repeated ids by digest; sources ascend
    by their UTF-8 bytes, null first. Returns ``doc_id``, ``source``, ``leaf``,
    ``subroot`` (of the source), ``root``, ``proof`` (``left`` and ``right`` sibling
    digests of each level) and the columns named in ``keep``; other columns are ignored.
    Repeated rows have proofs of their own. An empty table has an empty manifest.
    """
    kept = F.struct(F.col("doc_id"), F.col("source"), *keep)
    source = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    leaves = written(docs.select(source.alias("tree"), F.col("doc_id").alias("id"), leaf_digest().alias("digest"), kept.alias("kept")), "leaves")
    own, subroots = proofs(placed(leaves, "tree", "id", "digest"))
    sources = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("kept"), "digest")
    above, roots = proofs(placed(sources, "kept"))
    top = written(above.join(roots.select("tree", F.col("digest").alias("root")), "tree").select(
        F.col("kept").alias("tree"), F.col("digest").alias("subroot"), F.col("path").alias("rest"), "root"), "source-proofs")
    return own.join(top, "tree").select(
        "kept.doc_id", "kept.source", F.col("digest").alias("leaf"), "subroot", "root", F.concat("path", "rest").alias("proof"),
        *(f"kept.{name}" for name in keep))


def proofs(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The ``path`` of every leaf to the root of its ``tree``, and the root ``digest`` of every tree.

    ``leaves`` has ``tree``, ``place`` (consecutive inside a tree), ``digest`` and ``kept``, which is passed on.
    """
    sizes = written(leaves.groupBy("tree").agg(F.min("place").alias("first"), F.count("*").alias("n")), "tree-sizes")
    levels = families(leaves.join(sizes, "tree").select("tree", "n", (F.col("place") - F.col("first")).alias("at"), "digest", "kept"),
                      sizes.agg(F.max("n")).first()[0] or 0)
    roots = reduce(DataFrame.union, (level.filter("n = 1").select("tree", F.col("members")[0]["digest"].alias("digest")) for level in levels))
    paths, reach = members(levels[0], "kept"), 1
    if len(levels) > 1:
        steps = reduce(DataFrame.union, (members(family, F.lit(level).alias("level")) for level, family in enumerate(levels) if level))
    while reach < len(levels):
        steps = written(steps, "proof-steps")
        paths = extended(paths, steps.filter(F.col("level") == reach), reach)
        onward = F.col("level") % (2 * reach) == 0
        steps = extended(steps.filter(onward), steps.filter(~onward), reach)
        reach *= 2
    return paths, roots


def families(leaves: DataFrame, widest: int) -> list[DataFrame]:
    """The nodes of each level, from the leaves up, as the ``members`` of each parent; ``widest`` is the size of the largest tree."""
    nodes, levels = leaves, []
    while True:
        member = F.struct("at", "digest", *([] if levels else ["kept"]))
        levels.append(written(nodes.groupBy("tree", "n", F.floor(F.col("at") / FAN).alias("parent")).agg(
            F.sort_array(F.collect_list(member)).alias("members")), "families"))
        if widest <= 1:
            return levels
        nodes = levels[-1].filter("n > 1").select("tree", F.ceil(F.col("n") / FAN).alias("n"), F.col("parent").alias("at"),
                                                  F.sha2(F.array_join("members.digest", ""), 256).alias("digest"))
        widest = -(-widest // FAN)


def members(family: DataFrame, *further: str | Column) -> DataFrame:
    """Every node of a level with its siblings as the first step of its ``path``; a root has no step."""
    nodes = family.select("tree", "n", F.col("members.digest").alias("all"), F.posexplode("members").alias("before", "node")).select("*", "node.*")
    step = F.struct(F.array_join(F.slice("all", F.lit(1), F.col("before")), "").alias("left"),
                    F.array_join(F.slice("all", F.col("before") + 2, F.lit(FAN)), "").alias("right"))
    return nodes.select("tree", "at", "digest", *further, F.when(F.col("n") > 1, F.array(step)).otherwise(F.array()).alias("path"))


def extended(nodes: DataFrame, reached: DataFrame, reach: int) -> DataFrame:
    """``nodes`` with the paths of the nodes ``reach`` levels above them appended."""
    above = reached.select(F.col("tree").alias("_tree"), F.col("at").alias("_at"), F.col("path").alias("_path"),
                           *([F.col("level").alias("_level")] if "level" in nodes.columns else []))
    same = (F.col("tree") == F.col("_tree")) & (F.floor(F.col("at") / F.lit(FAN ** reach)) == F.col("_at"))
    if "level" in nodes.columns:
        same &= F.col("level") + reach == F.col("_level")
    return nodes.join(above, same, "left").select(
        *(c for c in nodes.columns if c != "path"), F.when(F.col("_path").isNull(), F.col("path")).otherwise(F.concat("path", "_path")).alias("path"))
