"""A Merkle manifest of a dataset: one root digest vouches for every record.

Records are leaves of one tree for each group, in key order; the groups' roots are leaves of the
tree above them. A parent is the SHA-256 of its children's digests, written as hex text, and
keeps a copy of its hash state from before each child. A changed record is then folded up to the
root by resuming these states with the new digest and the siblings to its right; what lies to
the left is never hashed again.

Trees are built in blocks of ``FAN_OUT ** height`` nodes, tier upon tier, so that no task and no
group grows with the data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadpulse.functions.ranking import global_row_number, tie_span
from leadpulse.llm.scratch import stored

FAN_OUT = 2
#: Levels that one task builds at a time.
HEIGHT = 12

NODES = "tree long, place long, nodes long, digest string"
PATH = T.ArrayType(T.StructType().add("left", T.StringType()).add("right", T.StringType()))


def record_digest(columns: Sequence[str], received: Mapping[str, str] | None = None) -> Column:
    """SHA-256 of a record's values, each preceded by its length in bytes; null is "-".

    ``received`` names other columns to read instead of some of them, for records that came
    back from elsewhere.
    """
    names = received or {}

    def field(name: str) -> Column:
        text = F.col(names.get(name, name)).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(field, columns)), 256)


def levels(nodes: int, height: int) -> int:
    """Levels that a block climbs in a tree with so many nodes on its lowest level."""
    n = 0
    while nodes > 1 and n < height:
        nodes = -(-nodes // FAN_OUT)
        n += 1
    return n


class Subtree:
    """Parents over a run of digests, with the hash state before each child slot."""

    def __init__(self, digests: list[bytes], height: int):
        self.rows, self.states = [digests], []
        for _ in range(height):
            before, parents = [], []
            for i in range(0, len(self.rows[-1]), FAN_OUT):
                state = sha256()
                for child in self.rows[-1][i : i + FAN_OUT]:
                    before.append(state.copy())
                    state.update(child)
                parents.append(state.hexdigest().encode())
            self.states.append(before)
            self.rows.append(parents)

    def siblings(self, slot: int) -> list[tuple[bytes, bytes]]:
        """On each level the digests to the left and to the right under the same parent."""
        found = []
        for row in self.rows[:-1]:
            first = slot - slot % FAN_OUT
            found.append((b"".join(row[first:slot]), b"".join(row[slot + 1 : first + FAN_OUT])))
            slot //= FAN_OUT
        return found

    def fold(self, slot: int, digest: bytes, siblings: list[tuple[bytes, bytes]]) -> bytes:
        """The top digest if the node at ``slot`` had this ``digest``."""
        for before, (_, right) in zip(self.states, siblings, strict=True):
            digest = resume(before[slot], digest, right)
            slot //= FAN_OUT
        return digest


def resume(state, digest: bytes, right: bytes) -> bytes:
    state = state.copy()
    state.update(digest)
    state.update(right)
    return state.hexdigest().encode()


def _digests(column: pa.ChunkedArray) -> list[bytes]:
    return column.cast(pa.binary()).to_pylist()


def _block(height: int) -> Column:
    return F.floor(F.col("place") / FAN_OUT**height).alias("block")


def _tiers(nodes: DataFrame, height: int) -> list[DataFrame]:
    """``nodes`` and the tiers above them, up to one node for each tree."""

    def top(key: tuple, block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        count = block["nodes"][0].as_py()
        digest = Subtree(_digests(block["digest"]), levels(count, height)).rows[-1][0].decode()
        row = {"tree": key[0].as_py(), "place": key[1].as_py(), "nodes": -(-count // FAN_OUT**height), "digest": digest}
        return pa.Table.from_pylist([row])

    found = [nodes]
    while (nodes.agg(F.max("nodes")).first()[0] or 0) > 1:
        nodes = stored(nodes.select("tree", "place", "nodes", "digest").groupBy("tree", _block(height)).applyInArrow(top, NODES), "manifest")
        found.append(nodes)
    return found


@dataclass
class Manifest:
    """``records`` are the tiers of the groups' trees, ``groups`` those of the tree above.

    The lowest tier of ``records`` has the input rows in column ``row``.
    """

    records: list[DataFrame]
    groups: list[DataFrame]
    height: int = HEIGHT

    def root(self) -> str | None:
        """The digest of the whole dataset; None if it has no records."""
        top = self.groups[-1].select("digest").first()
        return top and top["digest"]


def build(rows: DataFrame, group: str, key: str, leaf: str = "leaf", height: int = HEIGHT) -> Manifest:
    """The manifest of ``rows``, whose digests are in column ``leaf``.

    Groups are ordered by their bytes, a null group first; rows of a group by ``key``, null
    first, and repeated keys by digest. Hot groups are spread like all others.
    """
    packed = stored(rows.select(F.struct("*").alias("row"), F.col(leaf).alias("digest")), "records")
    order = [F.col(f"row.{group}").asc_nulls_first(), F.col(f"row.{key}").asc_nulls_first(), F.col("digest").asc()]
    numbered = global_row_number(packed, order, "number").withColumn("group", F.col(f"row.{group}"))
    leaves = tie_span(numbered, ["group"], "number").select(
        F.col("_tie_first").alias("tree"),
        (F.col("number") - F.col("_tie_first")).alias("place"),
        (F.col("_tie_last") - F.col("_tie_first") + 1).alias("nodes"),
        "digest",
        "row",
    )
    records = _tiers(stored(leaves, "leaves"), height)
    tops = global_row_number(records[-1].select("tree", "digest"), [F.col("tree").asc()], "number")
    tops = tops.select(F.lit(0).cast("long").alias("tree"), (F.col("number") - 1).alias("place"), "digest", F.col("tree").alias("of"))
    tops = stored(tops.crossJoin(tops.agg(F.count("*").alias("nodes"))), "groups")
    return Manifest(records, _tiers(tops, height), height)


def _paths(tiers: list[DataFrame], top: DataFrame, columns: list[str], height: int) -> DataFrame:
    """Siblings from each node of the lowest tier up to the root, given those of the top tier
    (``tree, place, path, top``); ``columns`` of the lowest tier are kept."""

    def extend(kept: list[str]):
        def steps(_: tuple, block: pa.Table, above: pa.Table) -> pa.Table:
            block = block.sort_by("place")
            tree = Subtree(_digests(block["digest"]), levels(block["nodes"][0].as_py(), height))
            rest = above["path"][0].as_py()
            own = ([{"left": a.decode(), "right": b.decode()} for a, b in tree.siblings(i)] for i in range(len(block)))
            path = pa.array([[*steps, *rest] for steps in own], above.schema.field("path").type)
            subroot = pa.array([above["subroot"][0].as_py()] * len(block), pa.string())
            return block.select(kept).append_column("path", path).append_column("subroot", subroot)

        return steps

    for tier in reversed(tiers):
        kept = columns if tier is tiers[0] else ["tree", "place"]
        schema = T.StructType([tier.schema[c] for c in kept]).add("path", PATH).add("subroot", "string")
        nodes = tier.groupBy("tree", _block(height))
        top = nodes.cogroup(top.groupBy("tree", "place")).applyInArrow(extend(kept), schema)
    return top


def proofs(manifest: Manifest, received: str = "leaf") -> DataFrame:
    """Every input row with ``subroot`` (its group's digest), ``root``, ``proof_sha256`` (of its
    siblings up to the root), ``folded_root``, which the digest in column ``received`` leads
    to with the siblings of the manifest, and ``verified``, whether that is the root.

    Input columns named like these are replaced. No rows give no rows.
    """
    height = manifest.height
    groups = manifest.groups[-1].withColumn("path", F.array().cast(PATH)).withColumn("subroot", F.lit(""))
    if len(manifest.groups) > 1:
        groups = _paths(manifest.groups[:-1], groups, ["of", "digest"], height)
    tops = groups.select(F.col("of").alias("tree"), F.lit(0).cast("long").alias("place"), "path", F.col("digest").alias("subroot"))
    paths = _paths(manifest.records[1:-1], tops, ["tree", "place"], height) if len(manifest.records) > 2 else tops

    def fold(_: tuple, block: pa.Table, above: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        tree = Subtree(_digests(block["digest"]), levels(block["nodes"][0].as_py(), height))
        steps = [(s["left"].encode(), s["right"].encode()) for s in above["path"][0].as_py()]
        resumed = [(sha256(left), right) for left, right in steps]
        rest = b"".join(left + right for left, right in steps)
        proof, folded = [], []
        for slot, digest in enumerate(_digests(block["received"])):
            siblings = tree.siblings(slot)
            proof.append(sha256(b"".join(left + right for left, right in siblings) + rest).hexdigest())
            digest = tree.fold(slot, digest, siblings)
            for state, right in resumed:
                digest = resume(state, digest, right)
            folded.append(digest.decode())
        subroot = [above["subroot"][0].as_py()] * len(block)
        columns = [pa.array(c, pa.string()) for c in (subroot, proof, folded)]
        return pa.Table.from_arrays([block["row"], *columns], names=["row", "subroot", "proof_sha256", "folded_root"])

    leaves = manifest.records[0].withColumn("received", F.col(f"row.{received}"))
    schema = T.StructType([leaves.schema["row"]])
    for name in ("subroot", "proof_sha256", "folded_root"):
        schema = schema.add(name, "string")
    folded = leaves.groupBy("tree", _block(height)).cogroup(paths.groupBy("tree", "place")).applyInArrow(fold, schema)
    new = ("subroot", "root", "proof_sha256", "folded_root", "verified")
    kept = [F.col(f"row.{c}") for c in leaves.schema["row"].dataType.names if c not in new]
    root = F.lit(manifest.root())
    return folded.select(*kept, "subroot", root.alias("root"), "proof_sha256", "folded_root", (F.col("folded_root") == root).alias("verified"))


def verified_records(
    docs: DataFrame, columns: Sequence[str], group: str, key: str, received: Mapping[str, str], height: int = HEIGHT
) -> DataFrame:
    """Build the manifest of ``docs`` over ``columns`` and check each record as it came back.

    ``received`` maps columns to those that hold the values that came back. Returns ``key``,
    ``leaf`` and what ``proofs`` adds.
    """
    rows = docs.select(key, group, record_digest(columns).alias("leaf"), record_digest(columns, received).alias("received_leaf"))
    return proofs(build(rows, group, key, height=height), "received_leaf").drop(group, "received_leaf")
