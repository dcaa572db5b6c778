"""Near-duplicate detection using fast similarity sketches, LSH banding and exact verification.

Two documents share an edge if the Jaccard similarity of their word shingle sets meets a threshold,
and each group is a connected component. All pairs in a bucket are covered without enumerating them:

1. Documents with identical shingle sets are collapsed into one node.
2. Each node is compared with one of its bucket centres. This connects most of a group, regardless
   of its size, with one comparison per member.
3. Buckets that still span several groups are resolved exactly. Nodes with too little overlap with
   other groups are pruned, and nodes with the same shared shingles are represented by the smallest.
   Comparisons run in tiles of bounded size, which emit only the edges that merge groups.

Words are split on ASCII whitespace and compared ignoring ASCII case. Null or empty text has an
empty shingle set and matches nothing. Rows with duplicate ids are each evaluated on their own text.
Each group keeps the rows with the smallest id (nulls last). Other columns are never read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    asc,
    asc_nulls_last,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    to_json,
    xxhash64,
)

from spokeline.llm.arrays import bounded_batches, list_array
from spokeline.llm.components import connected_components
from spokeline.llm.frames import (
    broadcast_if_small,
    document_key,
    join_summary,
    keyed_texts,
    exclude_keys,
)
from spokeline.llm.sketching import band_hashes, choose_banding, shingle_sets
from spokeline.operators.frames import keep_first_per_key, spread_by
from spokeline.scratch import materialize
from spokeline.session import register_module_by_value

register_module_by_value(__name__)

_BATCH_BYTES = 1 << 20
# Maximum number of shingle columns per matrix multiplication within a tile.
_TILE_COLUMNS = 4096
# Bit flags for a node's role. Nodes that share a flag do not need to be compared.
_OF_HOST, _FOLLOWER = 1, 2
_ROLES = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search settings for near-duplicate detection.

    ``miss_rate`` bounds the LSH false negative rate for a pair exactly at the threshold; it is far
    lower for more similar pairs. The block sizes limit task memory and do not affect results.
    """

    similarity: float = 0.8
    shingle_words: int = 5
    miss_rate: float = 1e-6
    block_sets: int = 1024
    block_shingles: int = 500_000

    def __post_init__(self) -> None:
        if not (
            0 < self.similarity <= 1
            and 0 < self.miss_rate < 1
            and self.shingle_words >= 1
        ):
            raise ValueError(f"Not a usable threshold, miss rate and shingle: {self}")

    def reached(self, intersection, union):
        """Check set sizes (columns or arrays) against the threshold using integer arithmetic."""
        threshold = Fraction(self.similarity).limit_denominator(1_000_000)
        return intersection * threshold.denominator >= union * threshold.numerator


def group_near_duplicates(
    documents: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the smallest id in the group, and ``kept`` flags the rows with that id.
    """
    return _assign_groups(keyed_texts(documents), likeness).select(
        "key.doc_id",
        "n_shingles",
        "component_id",
        col("key.doc_id").eqNullSafe(col("component_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate to exactly one unchanged row per group, keeping all rows that have no words.

    Ties on the smallest id are broken by text hash, then by row content.
    """
    grouped = _assign_groups(keyed_texts(documents), likeness).filter("n_shingles > 0")
    key_counts = materialize(
        grouped.groupBy("group", "key").count(), "duplicate-groups"
    )
    canonical = keep_first_per_key(
        key_counts, ["group"], [asc_nulls_last("key.doc_id"), asc("key")]
    )
    unique_rows = exclude_keys(
        documents, key_counts.join(canonical.filter("count = 1"), "key", "left_anti")
    )
    duplicate_keys = broadcast_if_small(
        canonical.filter("count > 1").select("key"), "repeated-winners"
    )
    if duplicate_keys.isEmpty():
        return unique_rows
    rows = documents.select(
        document_key(documents).alias("key"), struct("*").alias("row")
    )
    deduplicated = keep_first_per_key(
        rows.join(duplicate_keys, "key"), ["key"], [to_json("row")]
    )
    return unique_rows.union(deduplicated.select("row.*"))


def _assign_groups(texts: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return each row's ``key``, ``n_shingles``, internal ``group`` and ``component_id``."""
    sketches = materialize(_sketch(texts, likeness), "sketches")
    nodes = materialize(
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("node").alias("node"), F.min("key.doc_id").alias("first_id")),
        "distinct-sets",
    )
    members = materialize(
        _bucket_members(sketches.join(nodes, "node", "left_semi")), "buckets"
    )
    candidates = sketches.join(members.select("node").distinct(), "node").select(
        "key", "node"
    )
    sets = materialize(
        _candidate_shingle_sets(texts, candidates, likeness), "shingle-sets"
    )

    initial_roots = connected_components(
        materialize(_link_to_centres(members, sets, likeness), "links")
    )
    merged_roots = connected_components(
        materialize(
            _link_remaining_groups(members, sets, initial_roots, likeness), "links"
        )
    )
    grouped = _resolve_group_roots(
        _resolve_group_roots(nodes.withColumn("group", col("node")), initial_roots),
        merged_roots,
    )
    min_ids = grouped.groupBy("group").agg(F.min("first_id").alias("smallest"))
    return (
        sketches.select("key", "n_shingles", "digest")
        .join(join_summary(grouped, min_ids, "group"), "digest", "left")
        .withColumn("component_id", coalesce("smallest", "key.doc_id"))
    )


def _resolve_group_roots(df: DataFrame, components: DataFrame) -> DataFrame:
    """Replace each ``group`` with the root of its connected component."""
    roots = components.select(col("node").alias("group"), "root")
    joined = df.join(roots, "group", "left")
    return joined.withColumn("group", coalesce("root", "group")).drop("root")


def _sketch(texts: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    banding = choose_banding(likeness.similarity, likeness.miss_rate)

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, _BATCH_BYTES):
            sets = shingle_sets(batch["text"], likeness.shingle_words)
            buckets = band_hashes(sets, banding).ravel()
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "n_shingles": [len(hashes) for hashes in sets],
                    "digest": [xxhash.xxh3_128_digest(hashes) for hashes in sets],
                    "buckets": list_array(buckets, np.full(len(sets), banding.bands)),
                }
            )

    key_type = texts.schema["key"].dataType.simpleString()
    schema = f"key {key_type}, n_shingles long, digest binary, buckets array<long>"
    return texts.mapInArrow(sketch_batches, schema).withColumn(
        "node", monotonically_increasing_id()
    )


def _bucket_members(sketches: DataFrame) -> DataFrame:
    """Return each ``node`` of every multi-node ``bucket``, with the bucket size as ``crowd``."""
    banded = sketches.select("node", explode("buckets").alias("bucket"))
    bucket_sizes = (
        banded.groupBy("bucket").agg(count("*").alias("crowd")).filter("crowd > 1")
    )
    return banded.join(
        broadcast_if_small(bucket_sizes, "crowds", row_bytes=32), "bucket"
    )


def _candidate_shingle_sets(
    texts: DataFrame, candidates: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Compute ``shingles`` for candidates only; for all rows they would exceed the corpus size."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, _BATCH_BYTES):
            sets = shingle_sets(batch["text"], likeness.shingle_words)
            shingles = list_array(
                np.concatenate(sets).view(np.int64), [len(hashes) for hashes in sets]
            )
            yield pa.record_batch({"node": batch["node"], "shingles": shingles})

    candidate_texts = texts.join(
        broadcast_if_small(candidates, "candidates"), "key"
    ).select("node", "text")
    deduplicated = keep_first_per_key(candidate_texts, ["node"], [col("node")])
    return deduplicated.mapInArrow(shingle_batches, "node long, shingles array<long>")


def _link_to_centres(
    members: DataFrame, sets: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Link each node to its most frequent bucket centre if the pair meets the threshold.

    A bucket's centre is the member with the largest total bucket size, usually the original.
    """
    centrality = members.groupBy("node").agg(F.sum("crowd").alias("pull"))
    centres = (
        members.join(centrality, "node")
        .groupBy("bucket")
        .agg(F.max(struct("pull", "node")).alias("centre"))
    )
    candidate_pairs = (
        join_summary(members, centres, "bucket")
        .filter("node != centre.node")
        .groupBy("node", "centre")
        .count()
        .groupBy("node")
        .agg(F.max(struct("count", "centre"))["centre"]["node"].alias("centre"))
    )
    intersection = F.size(array_intersect("shingles", "central")).cast("long")
    union = F.size("shingles") + F.size("central") - intersection
    return (
        candidate_pairs.join(sets, "node")
        .join(sets.toDF("centre", "central"), "centre")
        .filter(likeness.reached(intersection, union))
        .select("node", "centre")
    )


def _link_remaining_groups(
    members: DataFrame,
    sets: DataFrame,
    components: DataFrame,
    likeness: SimilarityConfig,
) -> DataFrame:
    """Find edges between groups that still share a bucket.

    Each such bucket is assigned to its largest group, the ``host``. Buckets with the same host
    overlap heavily, so they are processed together and a node is shuffled once for all of them.
    """
    nodes = _resolve_group_roots(
        sets.select("node", col("node").alias("group")), components
    )
    node_groups = materialize(
        join_summary(nodes, nodes.groupBy("group").count(), "group"), "groups"
    )
    member_groups = members.join(node_groups, "node")
    hosts = (
        member_groups.groupBy("bucket")
        .agg(
            F.max(struct("count", "group"))["group"].alias("host"),
            (F.min("group") < F.max("group")).alias("is_mixed"),
        )
        .filter("is_mixed")
    )
    unresolved = (
        join_summary(member_groups, hosts, "bucket")
        .select("host", "node", "group")
        .distinct()
    )
    unresolved = materialize(unresolved, "unsettled")
    candidates = _shared_shingles(
        sets.join(unresolved.drop("host").distinct(), "node"), likeness
    )
    candidates = materialize(candidates, "shared-parts")
    assignments = _deal_to_tiles(
        unresolved.join(candidates.drop("shingles"), "node"), likeness
    )
    tiles = assignments.join(candidates.select("node", "size", "shingles"), "node")

    def find_tile_edges(tile_key: tuple, tile: pa.Table) -> pa.Table:
        left, right = (
            tile.filter(pc.equal(tile["block"], block)) for block in tile_key[1:]
        )
        intersection = _intersection_sizes(left["shingles"], right["shingles"])
        union = (
            left["size"].to_numpy()[:, None] + right["size"].to_numpy() - intersection
        )
        groups = left["group"].to_numpy(), right["group"].to_numpy()
        return _spanning_links(likeness.reached(intersection, union), *groups)

    keys = "host", "left", "right"
    return (
        spread_by(tiles, *keys)
        .groupBy(*keys)
        .applyInArrow(find_tile_edges, "one long, other long")
    )


def _shared_shingles(sets: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return each node's full set ``size`` and the ``shingles`` it shares with other groups.

    Only these shingles can appear in a cross-group intersection, so nodes with too few are pruned.
    """
    size = F.size("shingles").cast("long").alias("size")
    exploded = sets.select("node", "group", size, explode("shingles").alias("shingle"))
    shared = exploded.groupBy("shingle").agg(
        (F.min("group") < F.max("group")).alias("is_shared")
    )
    return (
        join_summary(exploded, shared.filter("is_shared"), "shingle", how="left_semi")
        .groupBy("node", "size")
        .agg(
            collect_list("shingle").alias("shingles"),
            count("shingle").alias("part_size"),
            bit_xor(xxhash64("shingle")).alias("part"),
        )
        .filter(likeness.reached(col("part_size"), col("size")))
    )


def _deal_to_tiles(guests: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Partition each host's nodes into blocks by role, and pair the blocks that need comparing.

    Nodes in the host group are already connected. Among nodes with the same shared shingles, the
    one with the smallest set (the leader) matches everything the others (its followers) match, so
    two followers are connected transitively through their leaders.
    """
    smallest_node = F.min(struct("size", "node"))["node"].alias("leader")
    leaders = guests.groupBy("host", "part").agg(smallest_node)
    flags = expr(f"IF(group = host, {_OF_HOST}, 0) | IF(node = leader, 0, {_FOLLOWER})")
    load = greatest(
        lit(1 / likeness.block_sets), col("part_size") / likeness.block_shingles
    )
    node_roles = join_summary(guests, leaders, "host", "part").withColumns(
        {"role": flags, "load": load}
    )
    node_roles = materialize(node_roles, "roles")
    count_exprs = (
        expr(f"ceil(sum(IF(role = {role}, load, 0)))") for role in range(_ROLES)
    )
    block_counts = materialize(
        node_roles.groupBy("host").agg(array(*count_exprs).alias("blocks")), "blocks"
    )

    block_expr = f"role + {_ROLES} * pmod(xxhash64(node), blocks[role]) AS block"
    return (
        node_roles.join(block_counts, "host")
        .selectExpr("*", block_expr, "posexplode(blocks) AS (other, count)")
        .filter("role & other = 0 AND count > 0")
        .withColumn(
            "partner", expr(f"explode(sequence(other, {_ROLES} * count - 1, {_ROLES}))")
        )
        .withColumns(
            {"left": least("block", "partner"), "right": greatest("block", "partner")}
        )
        .select("host", "left", "right", "block", "group", "node")
    )


def _intersection_sizes(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    """Return the pairwise intersection sizes of the left and right shingle sets."""
    common = pa.array(np.intersect1d(pc.list_flatten(left), pc.list_flatten(right)))

    def iter_incidence_matrices(sets: pa.ChunkedArray) -> Iterator[np.ndarray]:
        rows = np.repeat(np.arange(len(sets)), pc.list_value_length(sets))
        columns = pc.index_in(pc.list_flatten(sets), common).fill_null(-1).to_numpy()
        for start in range(0, len(common), _TILE_COLUMNS):
            width = min(_TILE_COLUMNS, len(common) - start)
            in_chunk = (columns >= start) & (columns < start + width)
            matrix = np.zeros((len(sets), width), np.float32)
            matrix[rows[in_chunk], columns[in_chunk] - start] = 1
            yield matrix

    sizes = np.zeros((len(left), len(right)), np.int64)
    for left_matrix, right_matrix in zip(
        iter_incidence_matrices(left), iter_incidence_matrices(right)
    ):
        sizes += (left_matrix @ right_matrix.T).astype(np.int64)
    return sizes


def _spanning_links(
    is_similar: np.ndarray, left: np.ndarray, right: np.ndarray
) -> pa.Table:
    """Return a spanning forest that connects all similar ``left`` and ``right`` groups."""
    groups = np.concatenate([left, right])
    edges = []
    for row in np.flatnonzero(is_similar.any(axis=1)):
        groups_to_merge = np.setdiff1d(
            groups[len(left) :][is_similar[row]], groups[row]
        )
        edges += [(groups[row], dst) for dst in groups_to_merge]
        groups[np.isin(groups, groups_to_merge)] = groups[row]
    src, dst = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table({"one": src, "other": dst})
