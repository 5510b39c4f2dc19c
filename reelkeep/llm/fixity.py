"""Fixity audits of WARC replicas using Merkle trees.

The leaves are record digests, and each parent hashes its children in order. Records are grouped by
start offset into ranges, ranges into sections, sections into files, and files into a fixed number
of hash buckets (``shelf``) under the root. Nodes are keyed by offset rather than ordinal, so local
corruption does not affect sibling nodes, and no node has more than a few thousand children.

Each level is a table. An audit compares the roots and then, level by level, only the children of
mismatched nodes. A saved tree can represent a remote replica or an earlier snapshot.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    pmod,
    posexplode,
    sha2,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from reelkeep.llm.warc import scan_warc
from reelkeep.operators.joins import broadcast_if_small, lookup_join
from reelkeep.workspace import (
    materialize,
    materialize_with_count,
    output_folder,
    run_concurrently,
    save,
)

# A node at depth n is keyed by the first n of these columns.
PATH = ("shelf", "file", "section", "range", "offset")
_SHELVES = 1024
_SECTION_BYTES = 16 * 1024**2
_RANGE_BYTES = 64 * 1024


@dataclass(frozen=True)
class MerkleTree:
    """One DataFrame of nodes and their ``digest`` per level, from the root to the records."""

    levels: tuple[DataFrame, ...]

    @classmethod
    def build(
        cls, spark: SparkSession, replica: str, target: str | None = None
    ) -> MerkleTree:
        """Hash every byte of a replica's WARC files and save the tree to a new directory."""
        tree_dir = output_folder(spark, target, "tree")
        offset = col("offset")
        ancestor_keys = {
            "shelf": pmod(xxhash64("file"), lit(_SHELVES)),
            "section": offset - offset % _SECTION_BYTES,
            "range": offset - offset % _RANGE_BYTES,
        }
        leaves = scan_warc(spark, replica).withColumns(ancestor_keys)
        levels = [save(leaves, f"{tree_dir}/depth{len(PATH)}")]
        for depth in reversed(range(len(PATH))):
            children = sort_array(collect_list(struct(PATH[depth], "digest")))
            digest = sha2(to_json(children), 256).alias("digest")
            nodes = levels[0].groupBy(*PATH[:depth]).agg(digest)
            levels.insert(0, save(nodes, f"{tree_dir}/depth{depth}"))
        return cls(tuple(levels))

    @classmethod
    def load(cls, spark: SparkSession, tree_dir: str) -> MerkleTree:
        """Load a saved tree."""
        depths = range(len(PATH) + 1)
        return cls(
            tuple(spark.read.parquet(f"{tree_dir}/depth{depth}") for depth in depths)
        )

    def root(self) -> str:
        """Return the root digest, which covers the whole replica."""
        return self.levels[0].first()["digest"]


def find_mismatched_leaves(left: MerkleTree, right: MerkleTree) -> list[DataFrame]:
    """Traverse both trees top-down and return each tree's records in the mismatched ranges."""
    trees = (left, right)
    if left.root() == right.root():
        return [tree.levels[-1].limit(0) for tree in trees]
    nodes = [tree.levels[1] for tree in trees]
    digests_match = (count("*") == 2) & (F.min("digest") == F.max("digest"))
    for depth in range(1, len(PATH)):
        key = list(PATH[:depth])
        compared = (
            nodes[0]
            .unionByName(nodes[1])
            .groupBy(key)
            .agg(digests_match.alias("agree"))
        )
        mismatches = compared.where("NOT agree").select(key)
        mismatches = broadcast_if_small(*materialize_with_count(mismatches))
        nodes = [
            tree.levels[depth + 1].join(mismatches, key, "left_semi") for tree in trees
        ]
    return nodes


def compare_trees(primary: MerkleTree, copy: MerkleTree) -> DataFrame:
    """Return one row per ``file`` and ``offset`` at which two replicas differ.

    ``primary_state`` and ``copy_state`` describe each replica at that offset: ``sound`` (a valid
    record), ``damaged`` (a corrupt byte range), ``absent`` (nothing starts there) or ``moved`` (the
    other replica's bytes are at another offset in the file). Two valid records mean that one was
    rewritten. ``length``, ``record_id`` and ``uri`` come from the valid side, preferring the
    primary if both or neither are valid.
    """
    span = struct("is_sound", "length", "record_id", "uri", "digest")
    primary_leaves, copy_leaves = (
        leaves.select("file", "offset", span.alias(name))
        for name, leaves in zip(
            ("primary", "copy"), find_mismatched_leaves(primary, copy)
        )
    )
    left, right = col("primary"), col("copy")
    copy_if_preferred = when(
        left.isNull() | (right["is_sound"] > left["is_sound"]), right
    )
    mismatches = materialize(
        primary_leaves.join(copy_leaves, ["file", "offset"], "full_outer")
        .where(~left["digest"].eqNullSafe(right["digest"]))
        .withColumn("shown", coalesce(copy_if_preferred, left))
        .select("file", "offset", "primary", "copy", "shown.*")
    )
    digest_presence = (
        mismatches.select("file", posexplode(array(left["digest"], right["digest"])))
        .toDF("file", "side", "digest")
        .dropna()
        .groupBy("file", "digest")
        .agg((F.min("side") < F.max("side")).alias("in_both"))
    )

    def get_state(side: str) -> Column:
        missing_state = when(col("in_both"), "moved").otherwise("absent")
        state = when(col(side)["is_sound"], "sound").when(
            col(side).isNotNull(), "damaged"
        )
        return state.otherwise(missing_state).alias(f"{side}_state")

    return lookup_join(mismatches, digest_presence, ["file", "digest"]).select(
        "file",
        "offset",
        "length",
        "record_id",
        "uri",
        get_state("primary"),
        get_state("copy"),
    )


def audit_replicas(spark: SparkSession, primary: str, copy: str) -> DataFrame:
    """Hash two directories of WARC files and report their differences using ``compare_trees``.

    Files are matched by relative path. Identical or empty replicas return no rows, and an empty
    file is treated as missing. Corruption shared by both replicas is not reported, although
    ``scan_warc`` detects it.
    """
    trees = run_concurrently(
        spark, lambda path: MerkleTree.build(spark, path), {primary, copy}
    )
    return compare_trees(trees[primary], trees[copy])
