"""Prefix trie of conversations: which openings they share, and what a cache
of shared openings saves.

A node is a distinct sequence of first turns.  Its id is a chained digest, so
equal openings have equal ids wherever they are computed.  Conversations are
cut into blocks of ``BLOCK_NODES`` nodes and grouped by the digest at the end
of each block first; copies meet there and go on as one row.  Only where a
block has siblings, which may part in the middle, are its single turns grouped
as well.  A block without siblings is a chain whose turns all have its members.

Sums over subtrees take no walk along the tree.  Each node belongs to its
smallest member, so each conversation owns the end of its own path, from one
depth on.  What a subtree saves is the length of all openings that its members
don't own, and its leaves are counted at their owners.  Both are plain sums
over members.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from kwhouse.llm.common import Steps, materialize, share_package

BLOCK_NODES = 4
ID_BYTES = 16
ROOT = bytes(ID_BYTES)
ID_RANGE_BITS = 12  # conversation ids that are joined before they are hashed

BLOCK = "conv_id long, above binary, depth long, nodes array<struct<node:binary,before:long,chars:long>>, last boolean"
PARTS = ["above", "depth", "nodes"]


def node_id(parent: bytes, role: str, text: str) -> bytes:
    """The id of the node that a turn adds below ``parent``."""
    name = role.encode()
    return hashlib.blake2b(b"%b%d:%b%b" % (parent, len(name), name, text.encode()), digest_size=ID_BYTES).digest()


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of conversations whose rows arrive in order.  One block is held
    at a time, however long a conversation is."""
    kind = pa.struct([("node", pa.binary()), ("before", pa.int64()), ("chars", pa.int64())])
    out: list[tuple] = []
    conv, above, depth, nodes, at = None, b"", 0, [], 0

    def rows() -> pa.RecordBatch:
        ids, aboves, depths, lists, lasts = zip(*out, strict=True)
        out.clear()
        return pa.RecordBatch.from_pydict({
            "conv_id": pa.array(ids, pa.int64()), "above": pa.array(aboves, pa.binary()), "depth": pa.array(depths, pa.int64()),
            "nodes": pa.array(lists, pa.list_(kind)), "last": pa.array(lasts, pa.bool_()),
        })

    for batch in batches:
        for conv_id, said, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "said", "role", "text")), strict=True):
            if conv_id != conv:
                if nodes:
                    out.append((conv, above, depth, nodes, True))
                conv, above, depth, nodes, at = conv_id, b"", 0, [(ROOT, 0, 0)], 0
            if said:
                last = nodes[-1][0]
                if len(nodes) == BLOCK_NODES:
                    out.append((conv, above, depth, nodes, False))
                    above, depth, nodes = last, depth + BLOCK_NODES, []
                nodes.append((node_id(last, role, text), at, len(text)))
                at += len(text)
        if out:
            yield rows()
    if nodes:
        out.append((conv, above, depth, nodes, True))
        yield rows()


def blocks_of(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Each conversation as blocks of nodes, the root first."""
    empty = F.lit("")
    rows = turns.select(
        "conv_id", F.lit(True).alias("said"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"),
    )
    if conversations is not None:
        none = F.lit(None).cast("long")
        rows = rows.union(conversations.select("conv_id", F.lit(False), none, empty, empty))
    share_package(turns)
    ordered = rows.where(F.col("conv_id").isNotNull()).repartition("conv_id")
    return ordered.sortWithinPartitions("conv_id", "said", "turn", "role", "text").mapInArrow(_cut, BLOCK)


def _single_nodes(blocks: DataFrame, totals: dict[str, str]) -> DataFrame:
    """Nodes of distinct blocks.  ``totals`` names, for each column over the
    members of a node, the aggregate that unites it; ``ends`` counts for the
    last node of a block alone.  Nodes of blocks with siblings are grouped."""
    path = ["node", "parent", "depth", "before", "chars"]
    before = F.when(F.col("k") > 0, F.get("nodes", F.col("k") - 1)["node"]).otherwise(F.col("above"))
    ends = F.when(F.col("k") == F.size("nodes") - 1, F.col("ends")).otherwise(0)
    nodes = (
        blocks.select("*", F.posexplode("nodes").alias("k", "one"))
        .select(
            "alone", "one.node", before.alias("parent"), (F.col("depth") + F.col("k")).alias("depth"), "one.before", "one.chars",
            *(ends.alias(c) if c == "ends" else F.col(c) for c in totals),
        )
    )
    parted = nodes.where(~F.col("alone")).groupBy(*path).agg(*(getattr(F, how)(c).alias(c) for c, how in totals.items()))
    return nodes.where("alone").select(*path, *totals).union(parted)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The trie of the conversations in ``turns`` (``conv_id``, ``turn``,
    ``role``, ``text``), and the node at which each conversation ends.

    Turns are ordered by ``turn``, null first, then role and text; a null role
    or text is empty.  ``conversations`` may list, by ``conv_id``, those that
    count though they may have no turn.  Rows without ``conv_id`` belong to no
    conversation and are left out.  Further columns are ignored.  Without
    conversations there is no node.

    Nodes have ``node`` and ``parent`` (ids; the root's parent is null),
    ``depth``, ``conv_id`` (smallest member), ``parent_conv_id`` (the
    parent's), ``n_convs``, ``n_children``, ``n_leaves`` (nodes without a child
    in the subtree) and ``saved_tokens`` (for each node of the subtree, its
    members but one times the characters of its last turn).  The second table
    has ``conv_id`` and ``node``.
    """
    steps = Steps(turns.sparkSession)
    blocks = steps.write("blocks", blocks_of(turns, conversations))
    last = F.element_at("nodes", -1)
    ends = materialize(blocks.where("last").select("conv_id", last["node"].alias("node"), (last["before"] + last["chars"]).alias("length")))

    totals = {"conv_id": "min", "n_convs": "sum", "ends": "sum"}
    whole = steps.write("whole", blocks.groupBy(*PARTS).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.count_if("last").alias("ends")
    ))
    # Tables on both sides of a join are stored first, so that Spark can split
    # an opening that many rows share.
    siblings = steps.write("siblings", whole.groupBy("above").agg((F.count("*") == 1).alias("alone")))
    whole = steps.write("marked", whole.join(siblings, "above"))

    # Where the part of its path that a conversation owns begins, and whether
    # that part ends in a leaf.  A copy owns nothing.
    owned = _single_nodes(whole, totals).groupBy("conv_id").agg(
        F.min("before").alias("shared"), F.max(F.col("n_convs") == F.col("ends")).alias("leaf")
    )
    owners = steps.write("owners", ends.join(owned, "conv_id", "left").select(
        "conv_id", F.coalesce("shared", "length").alias("shared"), F.coalesce(F.col("leaf"), F.lit(False)).cast("long").alias("n_leaves")
    ))
    block_end = last["node"].alias("end")
    sums = steps.write("sums", blocks.select("conv_id", block_end).join(owners, "conv_id").groupBy("end").agg(
        F.sum("shared").alias("shared"), F.min("shared").alias("least"), F.sum("n_leaves").alias("n_leaves")
    ))
    totals |= {"shared": "sum", "least": "min", "n_leaves": "sum"}
    nodes = steps.write("nodes", _single_nodes(whole.withColumn("end", last["node"]).join(sums, "end"), totals))

    children = steps.write("children", nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children")))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    saved = F.col("shared") - F.col("least") - (F.col("n_convs") - 1) * F.col("before")
    trie = materialize(
        nodes.join(parents, "parent", "left").join(children, "node", "left").select(
            "node", F.when(F.col("depth") > 0, F.col("parent")).alias("parent"), "depth", "conv_id", "parent_conv_id", "n_convs",
            F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves", saved.alias("saved_tokens"),
        )
    )
    steps.remove()
    return trie, ends.select("conv_id", "node")


def _hash_lists(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's id lists, which arrive in order, joined by commas."""
    node, digest = None, None
    for batch in batches:
        found = []
        for one, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist(), strict=True):
            if one != node:
                if node is not None:
                    found.append((node, digest.hexdigest()))
                node, digest = one, hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        if found:
            yield pa.RecordBatch.from_pydict(dict(zip(("node", "ends_sha256"), zip(*found, strict=True), strict=True)))
    if node is not None:
        yield pa.RecordBatch.from_pydict({"node": [node], "ends_sha256": [digest.hexdigest()]})


def trie_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each node of the trie, with ``ends_sha256``: a digest of the
    ids of all conversations that end there, ascending and joined by commas.

    Ids are joined in ranges first, so the task that hashes a node at which
    many conversations end reads few rows.
    """
    nodes, ends = prefix_trie(turns, conversations)
    ranges = ends.groupBy("node", F.shiftright("conv_id", ID_RANGE_BITS).alias("range")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    )
    ordered = ranges.repartition("node").sortWithinPartitions("node", "range").select("node", "ids")
    digests = ordered.mapInArrow(_hash_lists, "node binary, ends_sha256 string")
    return nodes.join(digests, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
