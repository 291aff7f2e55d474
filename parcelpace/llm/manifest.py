"""Merkle manifest for a table, with inclusion proofs derived from Octopus multiproofs.

Each row is hashed to a leaf. The leaves of each group form a binary tree in key order, and the
group roots form a top-level tree, so a single digest commits to the whole table. Trees are built in
tiers of bounded subtrees, so no task has to hold an entire group in memory.

Adjacent leaves share most of their proof nodes. Each partition of leaves therefore requests only
the nodes it cannot compute itself (Octopus; Aumasson and Endignoux, 2018), fetches them in one
join, computes the intermediate nodes once, and expands each leaf's proof locally.
"""

from __future__ import annotations

import hashlib
import json
from collections import defaultdict
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import ArrayType, BooleanType, StructType

from parcelpace.functions.parsing import quoted
from parcelpace.llm.frames import stored
from parcelpace.operators.ranking import with_running_totals
from parcelpace.operators.reshaping import union_by_name
from parcelpace.schemas import INT, LONG, TEXT, extend_schema, schema_of
from parcelpace.storage.paths import SharedPath
from parcelpace.storage.scratch import ScratchSpace
from parcelpace.storage.table import write_results

# Group trees are named "=<value>", or "" for null, so tree names sort in group order.
TOP_TREE = "*"

_COORDINATE_FIELDS = {"tree": TEXT, "level": INT, "index": LONG}
_NODE_SCHEMA = schema_of({**_COORDINATE_FIELDS, "width": LONG, "digest": TEXT})
_REQUEST_SCHEMA = schema_of({"part": LONG, **_COORDINATE_FIELDS})
_RANGE_OFFSET_SCHEMA = schema_of({"range": INT, "shift": LONG})
_PROOF_TYPE = ArrayType(schema_of({"sibling": TEXT, "on_left": BooleanType()}))
_TABLES = ("leaves", "nodes")
_METADATA_FILE = "manifest.json"

Path = tuple[tuple[str, bool], ...]


@dataclass(frozen=True)
class Layout:
    """The columns to hash, the sort key for leaves, and the column that groups them into trees."""

    columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    key: str = "doc_id"
    group: str = "lang"

    def leaf(self) -> Column:
        """Return the SHA-256 of the columns, each as ``<byte count>:<text>`` or ``-`` if null."""
        string_cols = (quoted(name).cast("string") for name in self.columns)
        fields = (F.concat(F.octet_length(col), F.lit(":"), col) for col in string_cols)
        return F.sha2(
            F.concat(*(F.coalesce(field, F.lit("-")) for field in fields)), 256
        )


@dataclass(frozen=True)
class Manifest:
    """Materialized Merkle trees for one table. Digests are lowercase hex and are hashed as text.

    ``leaves`` holds each row's ``key`` and ``leaf`` hash, its global ``position``, its ``index``
    within its ``tree``, and that tree's ``width`` and ``place`` among the ``n_trees``. ``nodes``
    holds every digest, keyed by ``tree``, ``level`` and ``index``.
    """

    layout: Layout
    root: str | None
    n_trees: int
    leaves: DataFrame
    nodes: DataFrame

    @classmethod
    def build(
        cls, df: DataFrame, layout: Layout = Layout(), tier_height: int = 12
    ) -> Manifest:
        """Hash the rows and build their trees; a task holds ``2 ** tier_height`` nodes at a time.

        Nodes are hashed in pairs, level by level, until one remains; an unpaired last node is
        hashed alone. A single leaf is its own subroot, and a single subroot is the root.

        Null groups and keys sort first. Rows with the same key are ordered by leaf hash, and each
        duplicate row gets its own leaf. Strings are hashed without truncation, and an empty string
        is distinct from null. Columns outside the layout are ignored. An empty table has no root.
        """
        with ScratchSpace(df.sparkSession) as scratch:
            hashed = stored(_hash_rows(df, layout), scratch)
            ordered, n_leaves = _assign_positions(
                hashed, ["tree", "key", "leaf", "serial"], scratch
            )
            tree_aggs = F.min("position").alias("first"), F.count("*").alias("width")
            trees, n_trees = _assign_positions(
                ordered.groupBy("tree").agg(*tree_aggs), ["tree"], scratch
            )
            trees = trees.withColumnRenamed("position", "place")
            index = (F.col("position") - F.col("first")).alias("index")
            columns = ["tree", "place", "width", index, "position", "key", "leaf"]
            leaves = stored(ordered.join(trees, "tree").select(*columns))
            group_nodes = _build_tree_nodes(
                leaves.withColumnRenamed("leaf", "digest"), n_leaves, tier_height
            )
            subroots = trees.join(
                group_nodes.where(F.col("width") == 1), "tree"
            ).select(
                F.lit(TOP_TREE).alias("tree"),
                F.col("place").alias("index"),
                F.lit(n_trees).cast(LONG).alias("width"),
                "digest",
            )
            top_nodes = _build_tree_nodes(stored(subroots), n_trees, tier_height)
        root_rows = top_nodes.where(F.col("width") == 1).collect()
        return cls(
            layout,
            root_rows[0].digest if root_rows else None,
            n_trees,
            leaves,
            group_nodes.union(top_nodes),
        )

    def write(self, folder: str) -> None:
        """Write the manifest to a folder without one. The metadata file commits the write."""
        spark = self.leaves.sparkSession
        metadata_path = SharedPath(spark, folder) / _METADATA_FILE
        if metadata_path.exists():
            raise FileExistsError(f"{folder} already holds a manifest")
        write_results(spark, folder, {name: getattr(self, name) for name in _TABLES})
        metadata = {
            "layout": asdict(self.layout),
            "root": self.root,
            "n_trees": self.n_trees,
        }
        metadata_path.write_once(json.dumps(metadata))

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Manifest:
        """Load a manifest saved by ``write``."""
        path = SharedPath(spark, folder)
        metadata = json.loads((path / _METADATA_FILE).read_text())
        tables = (spark.read.parquet(str(path / name)) for name in _TABLES)
        return cls(
            Layout(**metadata["layout"]), metadata["root"], metadata["n_trees"], *tables
        )

    def prove(self, leaves: DataFrame, partition_leaves: int = 4000) -> DataFrame:
        """Add ``subroot``, ``root`` and ``proof`` columns to some or all rows of ``self.leaves``.

        A proof lists the ``sibling`` of each node on the path from the leaf through the subroot to
        the root, and whether that sibling is ``on_left``. An unpaired node's sibling is ``""``.
        """
        n_trees = self.n_trees
        partitioned = leaves.withColumn(
            "part", F.expr(f"position div {partition_leaves}")
        )
        coordinates = partitioned.select(
            "part", "tree", "index", "width", "place"
        ).groupBy("part")
        requests = coordinates.applyInArrow(
            lambda partition: _build_node_requests(partition, n_trees), _REQUEST_SCHEMA
        )
        proof_nodes = stored(requests).join(
            self.nodes.drop("width"), list(_COORDINATE_FIELDS)
        )
        output_schema = extend_schema(
            partitioned.schema, subroot=TEXT, proof=_PROOF_TYPE
        )
        return (
            partitioned.groupBy("part")
            .cogroup(proof_nodes.groupBy("part"))
            .applyInArrow(
                lambda partition, nodes: _with_proofs(partition, nodes, n_trees),
                output_schema,
            )
            .select(
                *leaves.columns,
                "subroot",
                F.lit(self.root).cast(TEXT).alias("root"),
                "proof",
            )
        )

    def verify(self, df: DataFrame, partition_leaves: int = 4000) -> DataFrame:
        """Verify a copy of the table, returning the ``prove`` columns and three more for each leaf.

        ``found`` is the hash of the row in ``df`` with that group and key, ``folded_root`` is the
        root computed from that hash and the leaf's proof, and ``verified`` is whether it matches
        the manifest root. Rows with duplicate keys are matched in hash order. An unmatched leaf has
        a null ``found``, an unmatched row has a null ``leaf`` and proof, and neither is verified.
        """
        with ScratchSpace(df.sparkSession) as scratch:
            actual_hashes = stored(
                _hash_rows(df, self.layout).withColumnRenamed("leaf", "found"), scratch
            )
            joined = _join_leaf_hashes(self.leaves, actual_hashes, scratch)
        in_manifest = F.col("leaf").isNotNull()
        computed_root = compute_root_from_proof(F.col("found"), F.col("proof"))
        return (
            self.prove(joined.where(in_manifest), partition_leaves)
            .withColumn("folded_root", computed_root)
            .unionByName(joined.where(~in_manifest), allowMissingColumns=True)
            .withColumn(
                "verified",
                F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)),
            )
        )


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the Merkle root from a leaf hash and its inclusion proof."""

    def hash_with_sibling(node: Column, step: Column) -> Column:
        left = F.concat(step["sibling"], node)
        right = F.concat(node, step["sibling"])
        return F.sha2(F.when(step["on_left"], left).otherwise(right), 256)

    return F.aggregate(proof, leaf, hash_with_sibling)


def find_multiproof_nodes(
    indices: Collection[int], width: int
) -> Iterator[tuple[int, int]]:
    """Yield ``(level, index)`` for each node in the minimal multiproof of the given leaves."""
    known = set(indices)
    for level in range((width - 1).bit_length()):
        siblings = {index ^ 1 for index in known} - known
        yield from (
            (level, sibling) for sibling in siblings if sibling << level < width
        )
        known = {index >> 1 for index in known}


def _hash(*digests: str) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def _table(rows: list[tuple], schema: StructType) -> pa.Table:
    return pa.Table.from_struct_array(
        pa.array(rows, pa.struct(to_arrow_schema(schema)))
    )


def _hash_rows(df: DataFrame, layout: Layout) -> DataFrame:
    """Project rows to tree, key and hash before shuffling. ``serial`` distinguishes duplicates."""
    tree = F.coalesce(
        F.concat(F.lit("="), quoted(layout.group).cast("string")), F.lit("")
    )
    return df.select(
        tree.alias("tree"),
        quoted(layout.key).alias("key"),
        layout.leaf().alias("leaf"),
        F.monotonically_increasing_id().alias("serial"),
    )


def _assign_positions(
    df: DataFrame, order_by: list[str], scratch: ScratchSpace
) -> tuple[DataFrame, int]:
    """Return the rows with a global zero-based ``position`` in sort order, and the row count.

    Rows are numbered within each sorted range partition. One offset per partition is collected and
    broadcast.
    """
    partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    local_id_cols = {
        "range": F.spark_partition_id(),
        "position": F.monotonically_increasing_id(),
    }
    partitioned = stored(partitioned.withColumns(local_id_cols), scratch)
    offsets, total = [], 0
    partition_stats = partitioned.groupBy("range").agg(F.min("position"), F.count("*"))
    for partition_id, first_position, n_rows in sorted(partition_stats.collect()):
        offsets.append((partition_id, total - first_position))
        total += n_rows
    offsets = df.sparkSession.createDataFrame(_table(offsets, _RANGE_OFFSET_SCHEMA))
    with_offsets = partitioned.join(F.broadcast(offsets), "range")
    position = F.col("position") + F.col("shift")
    return (
        with_offsets.withColumn("position", position).drop(*_RANGE_OFFSET_SCHEMA.names),
        total,
    )


def _join_leaf_hashes(
    leaves: DataFrame, actual_hashes: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Full outer join leaves to row hashes on tree and key, ranking only duplicate keys' rows."""
    combined = leaves.unionByName(actual_hashes, allowMissingColumns=True)
    combined = combined.withColumn("name", F.struct("tree", "key"))
    merge_aggs = [F.max(column).alias(column) for column in (*leaves.columns, "found")]
    has_duplicates = (F.greatest(F.count("leaf"), F.count("found")) > 1).alias(
        "repeats"
    )
    by_key = stored(combined.groupBy("name").agg(*merge_aggs, has_duplicates))
    unique_key_rows = by_key.where(~F.col("repeats")).drop("name", "repeats")
    if by_key.where("repeats").isEmpty():
        return unique_key_rows
    duplicate_key_rows = combined.join(by_key.where("repeats"), "name", "left_semi")
    duplicate_key_rows = duplicate_key_rows.withColumns(
        {"side": F.isnull("leaf"), "n": F.lit(1)}
    )
    order_by = ["position", "found", "serial"]
    ranked = with_running_totals(
        duplicate_key_rows, order_by, ["n"], ["name", "side"], scratch
    )
    by_rank = ranked.groupBy("name", "n_before").agg(*merge_aggs)
    return unique_key_rows.union(stored(by_rank.select(unique_key_rows.columns)))


def _build_tree_nodes(leaves: DataFrame, n_leaves: int, tier_height: int) -> DataFrame:
    """Build all tree nodes from the given leaves, each with the ``width`` of its level."""
    if tier_height < 1:
        raise ValueError("a tier needs at least one level")

    def build_subtree(block: pa.Table) -> pa.Table:
        block = block.sort_by("index")
        tree, base_level, first_index, width = (
            block[name][0].as_py() for name in _NODE_SCHEMA.names[:-1]
        )
        digests, nodes = block["digest"].to_pylist(), []
        for level in range(
            base_level + 1, base_level + min(tier_height, (width - 1).bit_length()) + 1
        ):
            digests = [_hash(*digests[i : i + 2]) for i in range(0, len(digests), 2)]
            first_index, width = first_index // 2, (width + 1) // 2
            nodes += [
                (tree, level, first_index + i, width, digest)
                for i, digest in enumerate(digests)
            ]
        return _table(nodes, _NODE_SCHEMA)

    tiers = [leaves.withColumn("level", F.lit(0)).select(*_NODE_SCHEMA.names)]
    for base_level in range(0, max(n_leaves - 1, 0).bit_length(), tier_height):
        base_nodes = tiers[-1].where(
            (F.col("level") == base_level) & (F.col("width") > 1)
        )
        blocks = base_nodes.withColumn(
            "block", F.shiftright("index", tier_height)
        ).groupBy("tree", "block")
        tiers.append(stored(blocks.applyInArrow(build_subtree, _NODE_SCHEMA)))
    return union_by_name(tiers)


def _group_by_tree(
    partition: pa.Table, value_col: str
) -> dict[tuple[str, int, int], dict]:
    """Group a partition's ``value_col`` into ``{(tree, width, place): {index: value}}``."""
    values_by_tree = defaultdict(dict)
    columns = ("tree", "width", "place", "index", value_col)
    for tree, width, tree_index, index, value in zip(
        *(partition[name].to_pylist() for name in columns)
    ):
        values_by_tree[tree, width, tree_index][index] = value
    return values_by_tree


def _build_node_requests(partition: pa.Table, n_trees: int) -> pa.Table:
    partition_id = partition["part"][0].as_py()
    trees = _group_by_tree(partition, "index")
    tree_leaves = [
        (tree, width, indices) for (tree, width, _), indices in trees.items()
    ]
    tree_leaves.append((TOP_TREE, n_trees, [tree_index for *_, tree_index in trees]))
    rows = [
        (partition_id, tree, *node)
        for tree, width, indices in tree_leaves
        for node in find_multiproof_nodes(indices, width)
    ]
    return _table(rows, _REQUEST_SCHEMA)


def _with_proofs(partition: pa.Table, proof_nodes: pa.Table, n_trees: int) -> pa.Table:
    proof_digests = defaultdict(lambda: defaultdict(dict))
    for node in proof_nodes.to_pylist():
        proof_digests[node["tree"]][node["level"]][node["index"]] = node["digest"]
    subroots, paths = {}, {}
    for (tree, width, tree_index), leaf_digests in _group_by_tree(
        partition, "leaf"
    ).items():
        subroots[tree_index], paths[tree_index] = _compute_root_and_paths(
            leaf_digests, proof_digests[tree], width
        )
    _, top_paths = _compute_root_and_paths(subroots, proof_digests[TOP_TREE], n_trees)
    tree_indices = partition["place"].to_pylist()
    leaf_indices = partition["index"].to_pylist()
    proofs = [
        paths[tree_index][index] + top_paths[tree_index]
        for tree_index, index in zip(tree_indices, leaf_indices)
    ]
    partition = partition.append_column(
        "subroot", pa.array(map(subroots.get, tree_indices), pa.string())
    )
    return partition.append_column(
        "proof", pa.array(proofs, to_arrow_type(_PROOF_TYPE))
    )


def _compute_root_and_paths(
    digests: dict[int, str],
    proof_digests: Mapping[int, dict[int, str]],
    width: int,
    level: int = 0,
) -> tuple[str, dict[int, Path]]:
    """Return the root and the proof path of each node in ``digests``, hashing each parent once."""
    if width == 1:
        return digests[0], {0: ()}
    known = digests | proof_digests[level]
    parents = {
        n: _hash(known[2 * n], known.get(2 * n + 1, ""))
        for n in {i >> 1 for i in digests}
    }
    root, parent_paths = _compute_root_and_paths(
        parents, proof_digests, (width + 1) // 2, level + 1
    )
    return root, {
        n: ((known.get(n ^ 1, ""), n % 2 == 1), *parent_paths[n >> 1]) for n in digests
    }
