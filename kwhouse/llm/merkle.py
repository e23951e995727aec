"""Merkle manifest of a data set: one root hash for all rows, and for each row
the few hashes that lead from it to the root.

Rows are the leaves of one tree for each source, ordered by id; the roots of
these trees are the leaves of a last tree.  A parent is the SHA-256 of up to
``ARITY`` children.  It also keeps a copy of the hash state before each child's
slot.  To fold a changed row into the root, the state before its slot is
resumed with the changed hash and the hashes to the right; what lies to the
left is in the state already.

Trees are built in parts of ``PART_LEVELS`` levels, a part to a group of rows,
whose tops are built on in the same way.  So a source may hold any number of rows,
and no task takes more than one part at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from kwhouse.llm.common import Steps, materialize, share_package
from kwhouse.operators.joins import sized
from kwhouse.operators.keys import assign_keys_counted

ARITY = 3
PART_LEVELS = 8  # levels of a part

DOCUMENT = ("doc_id", "source", "lang", "n_chars", "text")
# Hashes beside a node's path to the root, a pair for each level.
PATH = "array<struct<left:array<string>,right:array<string>>>"
PATH_TYPE = pa.list_(pa.struct([("left", pa.list_(pa.string())), ("right", pa.list_(pa.string()))]))


def leaf_hash(columns: Sequence[str | Column] = DOCUMENT) -> Column:
    """SHA-256 of a row: of each value its UTF-8 length, a colon and the value,
    or a dash if it is null."""
    def field(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*(field(F.col(c) if isinstance(c, str) else c) for c in columns)), 256)


class HashTree:
    """A part of a tree, from its nodes up to one top.  ``size`` is the number
    of nodes of the whole tree at this level."""

    def __init__(self, nodes: list[str], size: int, levels: int) -> None:
        self.rows, self.states = [nodes], []
        while size > 1 and len(self.states) < levels:
            states, parents = [], []
            for start in range(0, len(nodes), ARITY):
                state = hashlib.sha256()
                for node in nodes[start : start + ARITY]:
                    states.append(state.copy())
                    state.update(node.encode())
                parents.append(state.hexdigest())
            self.states.append(states)
            self.rows.append(nodes := parents)
            size = -(-size // ARITY)
        self.top = nodes[0]

    def path(self, place: int) -> list[dict[str, list[str]]]:
        """The other children of each parent on the way up."""
        found = []
        for row in self.rows[:-1]:
            start = place - place % ARITY
            found.append({"left": row[start:place], "right": row[place + 1 : start + ARITY]})
            place //= ARITY
        return found

    def fold(self, place: int, node: str) -> str:
        """The top if ``node`` stood at ``place``."""
        for row, states in zip(self.rows, self.states):
            node = resume(states[place], node, row[place + 1 : place - place % ARITY + ARITY])
            place //= ARITY
        return node


def resume(state: hashlib._Hash, node: str, right: list[str]) -> str:
    """The parent whose hash state before a slot is ``state``."""
    state = state.copy()
    state.update("".join((node, *right)).encode())
    return state.hexdigest()


def _parts(batches: Iterable[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Rows that share the first two columns, which arrive in order."""
    part: list[tuple] = []
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if part and row[:2] != part[0][:2]:
                yield part
                part = []
            part.append(row)
    if part:
        yield part


def _batch(schema: pa.Schema, rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)


def _tops(batches: Iterable[pa.RecordBatch], levels: int) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("tree", pa.string()), ("place", pa.int64()), ("node", pa.string()), ("size", pa.int64())])
    for part in _parts(batches):
        tree, place, _, _, size = part[0]
        yield _batch(schema, [(tree, place, HashTree([row[3] for row in part], size, levels).top, -(-size // ARITY**levels))])


def _paths(batches: Iterable[pa.RecordBatch], levels: int) -> Iterator[pa.RecordBatch]:
    """Each node's path to the root.  The first row of a part has the path of
    the part's top."""
    schema = pa.schema([
        ("tree", pa.string()), ("place", pa.int64()), ("id", pa.int64()), ("node", pa.string()), ("path", PATH_TYPE),
        ("subroot", pa.string()), ("root", pa.string()), ("folded_root", pa.string()),
    ])
    for (_, _, _, _, _, _, _, above, subroot, root), *part in _parts(batches):
        tree = HashTree([row[3] for row in part], part[0][4], levels)
        states = [(hashlib.sha256("".join(level["left"]).encode()), level["right"]) for level in above]
        first, found = part[0][2], []
        for name, _, place, node, _, row_id, claim, *_ in part:
            top = None
            if claim is not None:
                top = tree.fold(place - first, claim)
                for state, right in states:
                    top = resume(state, top, right)
            found.append((name, place, row_id, node, tree.path(place - first) + above, subroot, root, top))
            if len(found) == 512:
                yield _batch(schema, found)
                found = []
        if found:
            yield _batch(schema, found)


def _part(levels: int) -> Column:
    return F.expr(f"place div {ARITY**levels}").alias("part")


def _in_parts(nodes: DataFrame) -> DataFrame:
    """Nodes and what is known of their tops, each part in order in one partition."""
    return nodes.repartition("tree", "part").sortWithinPartitions("tree", "part", "place")


def _levels(steps: Steps, name: str, nodes: DataFrame, size: int, levels: int) -> list[DataFrame]:
    """``nodes`` (``tree``, ``place``, ``node``, ``size``), the tops of their
    parts, and so on up to one node for each tree."""
    stages = [nodes]
    while size > 1:
        parts = stages[-1].select("tree", _part(levels), "place", "node", "size")
        tops = _in_parts(parts).mapInArrow(partial(_tops, levels=levels), "tree string, place long, node string, size long")
        stages.append(steps.write(f"{name}{len(stages)}", tops))
        size = -(-size // ARITY**levels)
    return stages


def _descend(nodes: DataFrame, tops: DataFrame, levels: int) -> DataFrame:
    """Paths of ``nodes`` from those of the tops of their parts."""
    none = lambda kind: F.lit(None).cast(kind)
    column = lambda name, kind: F.col(name) if name in nodes.columns else none(kind).alias(name)
    rows = nodes.select(
        "tree", _part(levels), "place", "node", "size", column("id", "long"), column("claim", "string"),
        none(PATH).alias("path"), none("string").alias("subroot"), none("string").alias("root"),
    )
    heads = tops.select(
        "tree", F.col("place").alias("part"), F.lit(-1).cast("long"), none("string"), none("long"), none("long"), none("string"),
        "path", "subroot", "root",
    )
    return _in_parts(rows.union(heads)).mapInArrow(
        partial(_paths, levels=levels), f"tree string, place long, id long, node string, path {PATH}, subroot string, root string, folded_root string"
    )


def manifest(leaves: DataFrame, part_levels: int = PART_LEVELS) -> DataFrame:
    """Prove that each row belongs to the data set: ``doc_id``, ``leaf``,
    ``subroot`` (of its source), ``root``, ``path`` (the hashes left and right
    of the way to the root, level by level) and ``folded_root``.

    ``leaves`` has ``doc_id``, ``source``, ``leaf`` and ``claim``: the hash of
    the row as recorded and as it is found now.  ``folded_root`` is the root
    that follows from the claim and the recorded hashes beside it; it equals
    ``root`` only if the row is unchanged.  Without a claim it is null.

    Leaves ascend by ``doc_id``, null first; rows with equal ids follow by
    hash.  A null source is a source of its own and comes first.  An empty
    table gives no rows.
    """
    steps = Steps(leaves.sparkSession)
    share_package(leaves)
    # Stored first, so that sorting doesn't read the documents twice.
    stored = steps.write("leaves", leaves.select(F.col("source").alias("tree"), F.col("doc_id").alias("id"), F.col("leaf").alias("node"), "claim"))
    keyed = assign_keys_counted(stored, "place", [F.col(c).asc_nulls_first() for c in ("tree", "id", "node", "claim")])
    sources = steps.write("sources", keyed.frame.groupBy("tree").agg(F.min("place").alias("first"), F.count("*").alias("size")))
    count, largest = sources.agg(F.count("*"), F.coalesce(F.max("size"), F.lit(0))).first()

    s, k = sized(sources, count).alias("s"), keyed.frame.alias("k")
    nodes = k.join(s, F.col("k.tree").eqNullSafe(F.col("s.tree"))).select(
        "k.tree", (F.col("place") - F.col("first")).alias("place"), "node", "size", "id", "claim"
    )
    stages = _levels(steps, "part", nodes, largest, part_levels)
    subroots = assign_keys_counted(stages[-1].select(F.col("tree").alias("source"), "node"), "place", [F.col("source").asc_nulls_first()])
    upper = subroots.frame.select(F.lit("").alias("tree"), (F.col("place") - 1).alias("place"), "node", F.lit(count).cast("long").alias("size"), "source")
    uppers = _levels(steps, "top", upper, count, part_levels)

    paths = uppers[-1].select("tree", "place", F.array().cast(PATH).alias("path"), F.lit(None).cast("string").alias("subroot"), F.col("node").alias("root"))
    for number, level in enumerate(reversed(uppers[:-1])):
        paths = steps.write(f"down{number}", _descend(level, paths, part_levels))
    # From here on trees are sources again, each with its root.
    named = upper.select("place", "source", F.col("node").alias("own"))
    paths = steps.write("roots", paths.drop("subroot").join(named, "place").select(
        F.col("source").alias("tree"), F.lit(0).cast("long").alias("place"), "path", F.col("own").alias("subroot"), "root"
    ))
    for number, level in enumerate(reversed(stages[1:-1])):
        paths = steps.write(f"parts{number}", _descend(level, paths, part_levels))
    proofs = materialize(_descend(stages[0], paths, part_levels).select("id", "node", "path", "subroot", "root", "folded_root"))
    keyed.release()
    subroots.release()
    steps.remove()
    return proofs.select(F.col("id").alias("doc_id"), F.col("node").alias("leaf"), "subroot", "root", "path", "folded_root")


def proof_hash(path: str = "path") -> Column:
    """SHA-256 of all hashes on a path, level by level from left to right."""
    levels = F.transform(path, lambda level: F.concat(level["left"], level["right"]))
    return F.sha2(F.array_join(F.flatten(levels), ""), 256)
