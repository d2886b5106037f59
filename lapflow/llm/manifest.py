"""Merkle tree manifest: a root digest for verifying a corpus, and a short inclusion proof for each document.

Each source has a tree over its documents, ordered by ``doc_id``, and a top-level tree combines the source subroots.
While a level has more than one node, each **run** of ``fanout`` sibling nodes (the last run may be shorter) is replaced
by the SHA-256 of their concatenated lowercase hex digests.

Leaves are split into aligned **partitions**, each a complete subtree. Higher levels are computed with a butterfly
exchange: in round r, partitions whose indices differ only in digit r exchange their current roots, and each computes
the common ancestor's hash independently. Every partition therefore accumulates its upper proof bottom-up. No top-down
pass is needed, and no group exceeds ``fanout`` rows, regardless of source size.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapflow.functions.arrays import make_struct
from lapflow.operators.joins import join_summary
from lapflow.operators.ranking import rank_globally
from lapflow.runtime import spool
from lapflow.sources.bundles import Bundle, save_bundle

ARTIFACT_KIND = "corpus manifest"
DIGEST_CHARS = 64
# A proof has one step per level, from leaf to root. Each step holds the sibling digests before and after the node.
PROOF_TYPE = "array<struct<before: string, after: string>>"
PARTITION_KEY = ["tree", "partition"]
MANIFEST_COLUMNS = ["doc_id", "source", "position", "leaf", "subroot", "root", "proof"]


@dataclass(frozen=True)
class MerkleTreeConfig:
    """Merkle tree settings: the ``columns`` hashed into each leaf, and the tree's ``fanout``.

    A partition holds ``fanout ** local_levels`` leaves. Partition size does not affect any digest.
    """

    columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    fanout: int = 16
    local_levels: int = 2

    def __post_init__(self):
        if self.fanout < 2 or self.local_levels < 1:
            raise ValueError("fanout must be at least 2 and local_levels at least 1")
        object.__setattr__(self, "columns", tuple(self.columns))

    def leaf(self) -> Column:
        """Return the row's leaf digest. The encoding is unambiguous and distinguishes null from empty values."""
        return F.sha2(F.concat(*map(_length_prefixed, self.columns)), 256)


@dataclass(frozen=True)
class Manifest:
    """The ``leaves`` of a corpus, plus the per-partition digests needed to derive their proofs.

    Together they take about 200 bytes per document. Proofs are about 30x larger, so they are never stored or shuffled.
    """

    shape: MerkleTreeConfig
    leaves: DataFrame
    partitions: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, config: MerkleTreeConfig = MerkleTreeConfig()
    ) -> "Manifest":
        """Build a manifest of all rows, regardless of length. Only ``config.columns`` are hashed.

        Null sources and IDs sort first, and sources are compared bytewise. Rows with the same source and ID are ordered
        by leaf digest, and duplicate rows each get their own leaf. An empty table has no leaves and no root.
        """
        digests = spool(docs.select("doc_id", "source", config.leaf().alias("leaf")))
        ranked, _ = rank_globally(digests, ["source", "doc_id", "leaf"])
        ranked = ranked.withColumn("tree", _length_prefixed("source"))
        trees = ranked.groupBy("tree").agg(
            F.min("rank").alias("first_rank"), F.count("*").alias("n_leaves")
        )
        trees, n_trees = rank_globally(trees, ["first_rank"])
        partition_size = config.fanout**config.local_levels
        leaves = spool(
            join_summary(ranked, trees.drop("rank"), "tree")
            .withColumn("position", F.expr("rank - first_rank"))
            .withColumn("partition", F.expr(f"position div {partition_size}"))
            .drop("rank", "first_rank")
        )
        subtrees = spool(_build_subtrees(leaves, config))

        partition_roots = subtrees.selectExpr(
            *PARTITION_KEY, "node", f"(n_leaves - 1) div {partition_size} + 1 AS width"
        )
        source_proofs = spool(
            butterfly_reduce(
                partition_roots,
                partition_roots.agg(F.max("width")).first()[0] or 0,
                config.fanout,
            )
        )
        subroots = source_proofs.filter("partition = 0").join(trees, "tree")
        subroots = subroots.selectExpr(
            "'top' AS tree", "rank AS partition", "node", f"{n_trees}L AS width"
        )
        corpus_proofs = butterfly_reduce(subroots, n_trees, config.fanout)
        corpus_proofs = corpus_proofs.selectExpr(
            "partition AS rank", "node AS root", "proof AS top"
        ).join(trees, "rank")
        upper_proofs = join_summary(
            source_proofs, corpus_proofs.select("tree", "root", "top"), "tree"
        )
        upper_proofs = upper_proofs.selectExpr(
            *PARTITION_KEY,
            "node AS subroot",
            "root",
            "concat(proof, top) AS upper_proof",
        )
        return cls(
            config,
            leaves.drop("n_leaves"),
            spool(subtrees.drop("node").join(upper_proofs, PARTITION_KEY)),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Manifest":
        """Load the latest manifest saved in ``folder``."""
        bundle = Bundle(spark, folder, ARTIFACT_KIND)
        return cls(
            MerkleTreeConfig(**bundle.values["shape"]),
            bundle.table("leaves"),
            bundle.table("partitions"),
        )

    def save(self, folder: str) -> None:
        """Atomically save the manifest to ``folder``."""
        metadata = {"shape": asdict(self.shape), "root": self.root()}
        spark = self.leaves.sparkSession
        save_bundle(
            spark,
            folder,
            ARTIFACT_KIND,
            metadata,
            {"leaves": self.leaves, "partitions": self.partitions},
        )

    def root(self) -> str | None:
        """Return the Merkle root of the corpus, or ``None`` if the corpus is empty."""
        first_row = self.partitions.select("root").first()
        return first_row and first_row.root

    def proofs(self) -> DataFrame:
        """Return ``MANIFEST_COLUMNS`` for each document. ``position`` is the zero-based index within its source."""
        return self._with_proofs(self.leaves).select(*MANIFEST_COLUMNS)

    def verify(self, docs: DataFrame) -> DataFrame:
        """Return ``proofs`` with the ``folded_root`` recomputed from the current ``docs``, and a ``verified`` flag.

        A missing document has a null ``folded_root`` and fails verification. For duplicate or null IDs, a leaf is
        checked against its own row if unchanged, and otherwise against the row with that ID and the smallest digest.
        """
        current_leaves = spool(
            docs.select(
                _length_prefixed("doc_id").alias("name"),
                self.shape.leaf().alias("leaf"),
            )
        )
        distinct_leaves = current_leaves.selectExpr(
            "leaf", "leaf AS intact_leaf"
        ).distinct()
        min_leaf_by_id = current_leaves.groupBy("name").agg(
            F.min("leaf").alias("namesake_leaf")
        )
        matched = join_summary(
            self.leaves.withColumn("name", _length_prefixed("doc_id")),
            distinct_leaves,
            "leaf",
            "left",
        )
        matched = self._with_proofs(
            join_summary(matched, min_leaf_by_id, "name", "left")
        )
        recomputed = matched.withColumn(
            "folded_root",
            fold(F.coalesce("intact_leaf", "namesake_leaf"), F.col("proof")),
        )
        return recomputed.selectExpr(
            *MANIFEST_COLUMNS, "folded_root", "folded_root <=> root AS verified"
        )

    def unlisted(self, docs: DataFrame) -> DataFrame:
        """Return the ``doc_id`` and ``leaf`` of rows in ``docs`` added or changed since the manifest was built."""
        current_leaves = docs.select("doc_id", self.shape.leaf().alias("leaf"))
        manifest_leaves = self.leaves.select("leaf").distinct()
        return join_summary(
            current_leaves, manifest_leaves, "leaf", "left_anti"
        ).select("doc_id", "leaf")

    def changes(self, other: "Manifest") -> DataFrame:
        """Diff this manifest against a newer one with the same config, without reading any documents.

        Returns one row per differing ``source`` and ``doc_id``, with the leaf counts ``n_removed`` and ``n_added``,
        and a ``change`` of ``removed``, ``added`` or ``changed`` (both). Duplicate rows are counted individually, and
        rows with a null ID are grouped as one document per source. Identical manifests produce no rows.
        """
        if self.shape != other.shape:
            raise ValueError("only manifests of one shape can be compared")
        signed_leaves = self.leaves_in_doubt(other).withColumn("sign", F.lit(-1))
        signed_leaves = signed_leaves.unionByName(
            other.leaves_in_doubt(self).withColumn("sign", F.lit(1))
        )
        net_changes = (
            signed_leaves.groupBy("source", "doc_id", "leaf")
            .agg(F.sum("sign").alias("gain"))
            .filter("gain != 0")
        )
        counts = F.expr("sum(greatest(-gain, 0)) AS n_removed"), F.expr(
            "sum(greatest(gain, 0)) AS n_added"
        )
        change_type = F.expr(
            "CASE WHEN n_added = 0 THEN 'removed' WHEN n_removed = 0 THEN 'added' ELSE 'changed' END"
        )
        return (
            net_changes.groupBy("source", "doc_id")
            .agg(*counts)
            .withColumn("change", change_type)
        )

    def leaves_in_doubt(self, other: "Manifest") -> DataFrame:
        """Return the leaves of partitions whose top-level digests differ in, or are missing from, ``other``."""
        compare_columns = [*PARTITION_KEY, f"runs_{self.shape.local_levels - 1}"]
        changed_partitions = self.partitions.select(*compare_columns).subtract(
            other.partitions.select(*compare_columns)
        )
        return self.leaves.join(
            changed_partitions.select(*PARTITION_KEY), PARTITION_KEY, "left_semi"
        )

    def _with_proofs(self, leaves: DataFrame) -> DataFrame:
        fanout = self.shape.fanout
        levels = self.shape.local_levels

        def build_local_step(level: int) -> Column:
            node_index = f"(position % {fanout**levels} div {fanout**level})"
            step = _build_proof_step(
                F.expr(f"runs_{level}[{node_index} div {fanout}]"),
                F.expr(f"{node_index} % {fanout}"),
            )
            return F.when(F.col("n_leaves") > fanout**level, F.array(step)).otherwise(
                F.array()
            )

        proof = F.concat(*map(build_local_step, range(levels)), "upper_proof")
        return leaves.join(self.partitions.hint("merge"), PARTITION_KEY).withColumn(
            "proof", proof
        )


def fold(leaf: Column, proof: Column) -> Column:
    """Compute the Merkle root from a leaf digest and its inclusion proof."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: F.sha2(F.concat(step.before, node, step.after), 256),
    )


def butterfly_reduce(partitions: DataFrame, max_width: int, fanout: int) -> DataFrame:
    """Replace each partition's ``node`` with the root of its ``tree``, and add the ``proof`` for that root.

    A tree's partitions are numbered from 0 to ``width - 1``. If the last subtree is incomplete, its empty slots are
    padded with placeholder rows without a proof, so that every group in the next round receives its digest.
    Placeholders never outnumber the real partitions.
    """
    state = partitions.withColumn("proof", F.array().cast(PROOF_TYPE))
    stride = 1
    while stride < max_width:
        group_start = F.expr(
            f"partition - partition div {stride} % {fanout} * {stride}"
        ).alias("leader")
        members = F.sort_array(
            F.collect_list(F.struct("partition", "node", "proof"))
        ).alias("members")
        n_slots = F.when(F.col("width") > stride * fanout, fanout).otherwise(
            F.size("members")
        )
        slots = (
            state.groupBy("tree", "width", group_start)
            .agg(members)
            .withColumn("run", F.array_join("members.node", "").cast("binary"))
            .withColumn("seat", F.explode(F.sequence(F.lit(0), n_slots - 1)))
        )
        member = F.get("members", "seat")
        has_parent = F.col("width") > stride
        extended_proof = F.concat(
            member.proof, F.array(_build_proof_step(F.col("run"), F.col("seat")))
        )
        state = slots.select(
            "tree",
            "width",
            F.expr(f"leader + seat * {stride}L").alias("partition"),
            F.when(has_parent, F.sha2("run", 256)).otherwise(member.node).alias("node"),
            F.when(has_parent, extended_proof).otherwise(member.proof).alias("proof"),
        )
        stride *= fanout
    return state.filter("partition < width").select(*PARTITION_KEY, "node", "proof")


def _build_subtrees(leaves: DataFrame, config: MerkleTreeConfig) -> DataFrame:
    """Build each partition's subtree, with a ``runs_<level>`` column per local level and its root as ``node``."""
    nodes = F.sort_array(F.collect_list(F.struct("position", "leaf"))).leaf
    partitions = leaves.groupBy(*PARTITION_KEY, "n_leaves").agg(nodes.alias("nodes"))
    run_starts = F.sequence(F.lit(1), F.size("nodes"), F.lit(config.fanout))
    runs = F.transform(
        run_starts,
        lambda start: F.array_join(F.slice("nodes", start, config.fanout), "").cast(
            "binary"
        ),
    )
    for level in range(config.local_levels):
        parents = F.transform(f"runs_{level}", lambda run: F.sha2(run, 256))
        next_level_nodes = F.when(
            F.col("n_leaves") > config.fanout**level, parents
        ).otherwise(F.col("nodes"))
        partitions = partitions.withColumn(f"runs_{level}", runs).withColumn(
            "nodes", next_level_nodes
        )
    return partitions.withColumn("node", F.col("nodes")[0]).drop("nodes")


def _build_proof_step(run: Column, node_index: Column) -> Column:
    start = node_index.cast("int") * DIGEST_CHARS
    before = F.substr(run, F.lit(1), start)
    after = F.substr(run, start + DIGEST_CHARS + 1)
    return make_struct(before=before.cast("string"), after=after.cast("string"))


def _length_prefixed(name: str) -> Column:
    """Encode a column as ``<number of UTF-8 bytes>:<value>``, or ``-`` for null."""
    value = F.col(name).cast("string")
    return F.coalesce(
        F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")
    )
