"""Merkle manifest of a table: a digest per row, one root digest, and for each row the proof that leads to the root.

Rows form one tree for each value of a column, and the roots of these trees form the top tree. Nodes hold the sibling
digests on the way to an ancestor four levels up. Joining the nodes with themselves then doubles that distance and
joins the pieces, until every node, and so every row, has its whole way to the root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gambit.llm.slices import SLICE, before_row, before_slice, in_slices
from gambit.sources import fs

#: Levels that one grouping of nodes climbs; 2**LEVELS neighbours meet in a group.
LEVELS = 4
#: Nodes that are broadcast to a join at most; each takes less than 2 KB.
BROADCAST_NODES = 1 << 14
#: What a proof says of each level: no sibling, a sibling to the left, or one to the right. A sibling's digest follows.
ALONE, LEFT, RIGHT = range(3)


def row_digest(*columns: Column) -> Column:
    """SHA-256 over a row's values: each as the length of its text in bytes, a colon and the text, or `-` for NULL."""
    texts = [c.cast("string") for c in columns]
    fields = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*fields), 256))


def _parent(*nodes: bytes) -> bytes:
    return hashlib.sha256("".join([n.hex() for n in nodes]).encode()).digest()


def combine(nodes: list[bytes], levels: int) -> tuple[bytes, list[bytes]]:
    """The ancestor of neighbouring nodes so many levels up, and each node's piece of a proof towards it."""
    pieces = [b""] * len(nodes)
    for level in range(levels):
        for i in range(len(pieces)):
            here = i >> level
            other = here ^ 1
            if other < len(nodes):
                pieces[i] += bytes([LEFT if other < here else RIGHT]) + nodes[other]
            else:
                pieces[i] += bytes([ALONE])
        nodes = [_parent(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], pieces


def follow(node: bytes, proof: bytes) -> tuple[bytes, bytes]:
    """The root that a row's digest and its proof lead to, and the digest over the proof's siblings."""
    at, siblings = 0, []
    while at < len(proof):
        side, at = proof[at], at + 1
        if side == ALONE:
            node = _parent(node)
            continue
        other, at = proof[at : at + 32], at + 32
        siblings.append(other)
        node = _parent(other, node) if side == LEFT else _parent(node, other)
    return node, _parent(*siblings)


def _per_row(function: Callable, names: tuple[str, str], types: tuple[pa.DataType, pa.DataType]) -> Callable:
    def run(first: pa.Array, second: pa.Array) -> pa.Array:
        pairs = [function(a, b) for a, b in zip(first.to_pylist(), second.to_pylist(), strict=True)]
        columns = [pa.array([p[i] for p in pairs], types[i]) for i in (0, 1)]
        return pa.StructArray.from_arrays(columns, names)

    return run


def folded(digest: Column, proof: Column) -> Column:
    """struct<root, siblings>: where a row's digest and proof lead, and the digest over the proof's siblings."""
    run = _per_row(follow, ("root", "siblings"), (pa.binary(), pa.binary()))
    return F.arrow_udf(run, "struct<root: binary, siblings: binary>")(digest, proof)


def _climb(nodes: DataFrame, level: int) -> DataFrame:
    """Group each tree's neighbours and find their ancestors: (node, tree, place, size, digest, members, pieces).

    `size` is the number of nodes that the tree has at the ancestors' level.
    """
    width = 1 << LEVELS
    block = F.shiftright("place", LEVELS)
    kept = [c for c in nodes.columns if c not in ("tree", "size")]
    groups = nodes.groupBy("tree", "size", block.alias("block")).agg(F.collect_list(F.struct(*kept)).alias("members"))
    in_order = F.array_sort("members", lambda a, b: F.when(a["place"] < b["place"], -1).otherwise(1))
    groups = groups.withColumn("members", in_order)
    # A tree of up to 16 nodes ends below the fourth level, when one node remains.
    height = F.least(F.lit(LEVELS), F.ceil(F.log2("size")).cast("int"))
    run = _per_row(combine, ("digest", "pieces"), (pa.binary(), pa.list_(pa.binary())))
    made = F.arrow_udf(run, "struct<digest: binary, pieces: array<binary>>")(F.col("members.digest"), height)
    return groups.withColumn("made", made).select(
        F.concat_ws("/", F.lit(level + 1), "block", "tree").alias("node"),
        "tree",
        F.col("block").alias("place"),
        F.ceil(F.col("size") / width).cast("bigint").alias("size"),
        "made.digest",
        "members",
        "made.pieces",
    )


def _climb_to_roots(nodes: DataFrame, level: int) -> tuple[list[DataFrame], int]:
    """Climb until each tree has one node left. Returns the groups of each climb, and the level reached."""
    climbs: list[DataFrame] = []
    while not climbs or (climbs[-1].agg(F.max("size")).first()[0] or 1) > 1:
        climbs.append(fs.materialize(_climb(nodes, level), "merkle_nodes")[0])
        nodes, level = climbs[-1].select("node", "tree", "place", "size", "digest"), level + 1
    return climbs, level


def _links(groups: DataFrame, level: int, subroots: int) -> DataFrame:
    """(node, level, ancestor, proof, subroot) of the members of each group."""
    members = groups.select(F.col("node").alias("ancestor"), F.inline(F.arrays_zip("members", "pieces")))
    subroot = F.col("members.digest") if level == subroots else F.lit(None).cast("binary")
    return members.select("members.node", F.lit(level).alias("level"), "ancestor", F.col("pieces").alias("proof"), subroot.alias("subroot"))


def _join_to_root(links: DataFrame, top: int) -> DataFrame:
    """Lengthen the links of all nodes until they end at the root, which stands at level `top`."""
    reach = 1
    while reach < top - 1:
        near = F.col("level") + reach >= top
        ahead = links.where(F.col("level") > reach)
        # A node has at most 16**reach others below it at this distance, so no join key is hot while there are many nodes ahead.
        few = ahead.count() <= BROADCAST_NODES
        ahead = ahead.select(F.col("node").alias("ancestor"), F.col("ancestor").alias("next"), F.col("proof").alias("more"), F.col("subroot").alias("later"))
        longer = links.where(~near).join(F.broadcast(ahead) if few else ahead, "ancestor").select(
            "node", "level", F.col("next").alias("ancestor"), F.concat("proof", "more").alias("proof"), F.coalesce("subroot", "later").alias("subroot")
        )
        links, reach = fs.materialize(longer.unionByName(links.where(near)), "merkle_links")[0], reach * 2
    return links


def prove(rows: DataFrame, digest: str, tree: str, key: str) -> DataFrame:
    """Find `subroot`, `root` and `proof` (binary) of rows with a binary `digest`, in one tree for each value of `tree`.

    A tree's leaves ascend by `key`, NULL first; rows with equal keys by digest. Two neighbours, or a last one alone, have
    their digest over both in hexadecimal text as parent; a lone leaf is its tree's subroot itself. The
    subroots, ascending by the value's text with NULL first, form the top tree in the same way. All columns of the rows
    pass through in a struct: the result is (row, subroot, root, proof). No rows give no rows.
    """
    leaves = rows.select(
        F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit("")).alias("tree"),
        F.col(key).alias("key"),
        F.col(digest).alias("digest"),
        F.struct(*rows.columns).alias("row"),
    )
    order = ("tree", "key", "digest")
    leaves = in_slices(leaves, *order)
    counts = leaves.groupBy("tree", SLICE).agg(F.count(F.lit(1)).alias("n"))
    starts = counts.select("tree", SLICE, before_slice(F.col("n"), "tree").alias("start"))
    starts = starts.join(counts.groupBy("tree").agg(F.sum("n").alias("size")), "tree")
    placed = leaves.join(starts, ["tree", SLICE]).withColumn("place", F.col("start") + before_row(F.lit(1), ("tree",), "key", "digest"))
    climbs, subroots = _climb_to_roots(placed.select("tree", "place", "size", "digest", "row"), 0)

    trees = in_slices(climbs[-1].select("node", "tree", "digest"), "tree")
    counts = trees.groupBy(SLICE).agg(F.count(F.lit(1)).alias("n"))
    starts = counts.select(SLICE, before_slice(F.col("n")).alias("start")).crossJoin(F.broadcast(counts.agg(F.sum("n").alias("size"))))
    placed = trees.join(starts, SLICE).withColumn("place", F.col("start") + before_row(F.lit(1), (), "tree"))
    upper, top = _climb_to_roots(placed.select("node", F.lit("").alias("tree"), "place", "size", "digest"), subroots)

    links = None
    for level, groups in enumerate(climbs[1:] + upper, 1):
        found = _links(groups, level, subroots)
        links = found if links is None else links.unionByName(found)
    ways = _join_to_root(fs.materialize(links, "merkle_links")[0], top).where("level = 1")
    root = upper[-1].select("digest").first()
    proved = climbs[0].select("node", "members", "pieces").join(ways.select("node", "subroot", F.col("proof").alias("rest")), "node")
    proved = proved.select("subroot", "rest", F.inline(F.arrays_zip("members", "pieces")))
    return proved.select(
        "members.row", "subroot", F.lit(root and bytes(root[0])).cast("binary").alias("root"), F.concat("pieces", "rest").alias("proof")
    )
