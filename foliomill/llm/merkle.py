"""Build a Merkle manifest: a root digest for a corpus and an inclusion proof for each document.

Digests are lower-case hex SHA-256 strings, and are hashed in that text form. The leaves of each
source are sorted by ``doc_id``. Each group of ``fan_out`` consecutive nodes is hashed into a parent
until one node remains; the last group may be smaller, even a single node. The remaining node is the
source's ``subroot``. The subroots, sorted by source, are combined into the ``root`` the same way.

A proof has one step per level, holding the concatenated ``left`` and ``right`` sibling digests.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foliomill.llm.groups import skew_join_groups
from foliomill.operators.ordering import add_row_numbers
from foliomill.operators.partitioning import partition_by, repartition_if_small
from foliomill.workspace import materialize

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PROOF_TYPE = "array<struct<left:string,right:string>>"
# Maximum number of nodes per window partition, regardless of the size of a source.
BLOCK_NODES = 4096


def leaf_digest(**overrides: Column) -> Column:
    """Return the digest of a row's ``LEAF_FIELDS``, using ``overrides`` for any fields given.

    Each field is encoded as its byte length, a colon and its value, or as a dash if it is null.
    """
    fields = (
        _length_prefix_field(overrides.get(name, F.col(name))) for name in LEAF_FIELDS
    )
    return F.sha2(F.concat(*fields), 256)


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Recompute the root digest from ``leaf`` and its inclusion ``proof``."""

    def hash_parent(node: Column, step: Column) -> Column:
        return F.sha2(F.concat(step["left"], node, step["right"]), 256)

    return F.aggregate(proof, leaf, hash_parent)


def proof_digest(proof: Column | str) -> Column:
    """Return the digest of all siblings in a proof, ordered by level and then left to right."""
    siblings = F.transform(proof, lambda step: F.concat(step["left"], step["right"]))
    return F.sha2(F.array_join(siblings, ""), 256)


def build_merkle_manifest(
    docs: DataFrame, carry: Sequence[str] = (), fan_out: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``source``, ``leaf``, ``subroot``, ``root`` and ``proof`` for every row.

    The manifest must cover the table exactly as given, so every row becomes a leaf, including rows
    with null or duplicate ids. Duplicates are ordered by digest. Null ids and sources sort first,
    and a null field hashes differently from an empty one. Texts are hashed in full and never
    shuffled. Columns listed in ``carry`` are passed through unless their name collides with an
    output column. An empty table produces an empty manifest.
    """
    if not 2 <= fan_out <= BLOCK_NODES:
        raise ValueError(f"fan_out must be between 2 and {BLOCK_NODES}")
    output_cols = ["doc_id", "source", "leaf", "subroot", "root", "proof"]
    passthrough_cols = [name for name in carry if name.lower() not in output_cols]
    leaves = repartition_if_small(docs, "doc_id").select(
        "doc_id",
        "source",
        leaf_digest().alias("leaf"),
        # Add a placeholder field because Parquet cannot store an empty struct.
        F.struct(F.lit(0), *passthrough_cols).alias("carried"),
    )
    nodes, max_width = _index_leaves_by_source(materialize(leaves))

    def combine_subroots(subroots: DataFrame) -> DataFrame:
        ranked = add_row_numbers(
            subroots.select(F.col("tree").alias("below"), "node"), ["below"], "at"
        )
        n_sources = ranked.count()
        top_tree = ranked.withColumns({"tree": F.lit(0), "width": F.lit(n_sources)})
        return _build_proofs(top_tree, n_sources, fan_out, _finalize_root).select(
            F.col("below").alias("tree"),
            F.lit(0).cast("long").alias("at"),
            F.col("node").alias("subroot"),
            "root",
            "proof",
        )

    with_proofs = _build_proofs(
        nodes, max_width, fan_out, combine_subroots
    ).withColumnRenamed("node", "leaf")
    return with_proofs.select(
        *output_cols, *(F.col("carried")[name].alias(name) for name in passthrough_cols)
    )


def audit_documents(docs: DataFrame, manifest: DataFrame, root: str) -> DataFrame:
    """Return each ``doc_id`` and its ``status``: ``intact``, ``altered``, ``missing`` or ``unlisted``.

    Only ``root`` has to be trusted, since manifest entries that fail verification against it are
    ignored. Rows with a duplicate or null id are audited as one group.
    """
    verified = manifest.filter(compute_root_from_proof("leaf", "proof") == root)
    expected = verified.select("doc_id", "leaf", F.lit(True).alias("is_listed"))
    actual = docs.select("doc_id", leaf_digest(), F.lit(False))
    n_listed = F.col("n_listed")
    n_found = F.col("n_found")
    status = (
        F.when(F.sum(n_found) == 0, "missing")
        .when(F.sum(n_listed) == 0, "unlisted")
        .when(F.bool_and(n_listed == n_found), "intact")
        .otherwise("altered")
    )
    is_listed = F.col("is_listed")
    return (
        expected.union(actual)
        .groupBy("doc_id", "leaf")
        .agg(
            F.count_if(is_listed).alias("n_listed"),
            F.count_if(~is_listed).alias("n_found"),
        )
        .groupBy("doc_id")
        .agg(status.alias("status"))
    )


def _length_prefix_field(field: Column) -> Column:
    value = field.cast("string")
    return F.coalesce(
        F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")
    )


def _index_leaves_by_source(leaves: DataFrame) -> tuple[DataFrame, int]:
    """Return each leaf as a ``node`` with its ``tree`` and index ``at``, and the maximum ``width``.

    A tree's id is the number of leaves before it, so trees sort in the same order as their sources.
    """
    numbered = add_row_numbers(leaves, ["source", "doc_id", "leaf"], "at")
    keyed = numbered.withColumn(
        "source_key", F.sha2(_length_prefix_field(F.col("source")), 256)
    )
    sizes = keyed.groupBy("source_key").agg(
        F.min("at").alias("tree"), F.count("*").alias("n_rows")
    )
    trees = materialize(sizes)
    nodes = (
        skew_join_groups(keyed, trees, "source_key")
        .withColumn("at", F.col("at") - F.col("tree"))
        .withColumnsRenamed({"leaf": "node", "n_rows": "width"})
    )
    return nodes.drop("source_key"), trees.agg(F.max("n_rows")).first()[0] or 0


def _build_proofs(
    nodes: DataFrame,
    max_width: int,
    fan_out: int,
    finalize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Add a ``proof`` to each node, for trees that are at most ``max_width`` nodes wide.

    The lowest levels are computed within blocks. The block roots form smaller trees, whose proofs
    are built recursively and joined back. ``finalize`` receives the root of each tree and returns
    the remainder of its proof. Any extra columns it returns are also propagated to the nodes.
    """
    n_levels = 1
    while fan_out**n_levels < max_width and fan_out ** (n_levels + 1) <= BLOCK_NODES:
        n_levels += 1
    block_size = fan_out**n_levels
    partitioned = partition_by(
        nodes.withColumn("block", F.expr(f"at div {block_size}")), "tree", "block"
    )
    block_proofs = _build_block_proofs(partitioned, n_levels, fan_out)
    block_roots = materialize(
        block_proofs.filter(F.col("at") % block_size == 0).select(
            "tree",
            F.col("block").alias("at"),
            _level_width(block_size).alias("width"),
            F.col("top").alias("node"),
        )
    )
    n_blocks = -(-max_width // block_size)
    upper_proofs = (
        _build_proofs(block_roots, n_blocks, fan_out, finalize)
        if n_blocks > 1
        else finalize(block_roots)
    )
    proof_suffixes = upper_proofs.drop("width", "node").withColumnsRenamed(
        {"at": "block", "proof": "rest"}
    )
    return (
        block_proofs.join(materialize(proof_suffixes).hint("merge"), ["tree", "block"])
        .withColumn("proof", F.concat("proof", "rest"))
        .drop("block", "top", "rest")
    )


def _build_block_proofs(nodes: DataFrame, n_levels: int, fan_out: int) -> DataFrame:
    """Add the in-block steps of each ``proof``, and each block's root as ``top`` on its first row.

    Every node is stored on the row of its first leaf, so its siblings are at fixed row offsets.
    """
    block_window = Window.partitionBy("tree", "block").orderBy("at")
    df = nodes.withColumn("top", F.col("node"))
    step_cols = [f"step_{n}" for n in range(n_levels)]
    for level, step_col in enumerate(step_cols):
        stride, sibling_offsets = fan_out**level, range(1, fan_out)
        node_index = F.expr(f"at div {stride}")
        width = _level_width(stride)
        child_index = node_index % fan_out
        group_size = F.least(F.lit(fan_out), width - node_index + child_index)
        left = [
            F.when(child_index >= n, F.lag("top", n * stride).over(block_window))
            for n in sibling_offsets
        ]
        right = [
            F.when(
                child_index + n < group_size,
                F.lead("top", n * stride).over(block_window),
            )
            for n in sibling_offsets
        ]
        siblings = F.struct(
            F.concat_ws("", *reversed(left)).alias("left"),
            F.concat_ws("", *right).alias("right"),
        )
        parent = F.when(
            child_index == 0, F.sha2(F.concat("top", f"{step_col}.right"), 256)
        )
        df = df.withColumn(step_col, F.when(F.isnotnull("top") & (width > 1), siblings))
        df = df.withColumn("top", F.when(width > 1, parent).otherwise(F.col("top")))
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ancestor_steps = (
        F.last(step_col, ignorenulls=True).over(running_window)
        for step_col in step_cols
    )
    return df.withColumn("proof", F.array_compact(F.array(*ancestor_steps))).drop(
        *step_cols
    )


def _level_width(stride: int) -> Column:
    """Return the node count of the level where each node covers ``stride`` current-level nodes."""
    return F.expr(f"(width + {stride - 1}L) div {stride}")


def _finalize_root(top: DataFrame) -> DataFrame:
    return top.withColumns({"root": F.col("node"), "proof": F.array().cast(PROOF_TYPE)})
