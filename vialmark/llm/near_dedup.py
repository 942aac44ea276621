"""Group near-duplicate documents using a multi-index Hamming join on b-bit MinHash signatures.

Documents with identical shingle sets form one *node*. Any two nodes whose signatures are within the
index radius share a key (see `HammingIndex`), and each edge is verified on the full shingle sets.

To avoid a quadratic number of comparisons in large groups, edges are found in two passes. First,
each node is compared only with its *leader*: the node that most often has the highest centrality in
its buckets, which is usually the original text. Nodes that match take the leader as their *label*.
Second, every bucket is searched for pairs with different labels. Skipped pairs are already
connected, so no connectivity is lost. This pass also prunes candidates that are provably below the
threshold, before any text is shuffled for them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    greatest,
    inline,
    lit,
    mode,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)
from xxhash import xxh3_128_digest

from vialmark.llm.batches import is_run_start, mix64
from vialmark.llm.buckets import (
    TILE_SIDE,
    in_tiles,
    map_tiles,
    bucket_membership,
    find_duplicate_key_entries,
    iter_tile_pairs,
)
from vialmark.llm.columns import (
    ROW_KEY,
    restore,
    rename_passthrough_columns,
    with_row_key,
)
from vialmark.llm.minhash import (
    HammingIndex,
    can_be_similar,
    parity_bitmap,
    parity_words,
    shingle_sets,
)
from vialmark.llm.steps import join_aggregate, store, stored_step
from vialmark.operators.graphs import connected_components

_SKETCH_COLUMNS = ["n_shingles", "signature", "parity"]
# Approximate size of a block of texts. Candidates are verified one pair of blocks at a time.
_BLOCK_BYTES, _BLOCK_TEXTS = 2 << 20, 128


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate matching settings, including the threshold and allowed false-negative rate."""

    shingle_words: int = 5
    min_percent: int = 80
    signature_symbols: int = 128
    miss_rate: float = 1e-6

    def index(self) -> HammingIndex:
        return HammingIndex(
            self.min_percent / 100, self.signature_symbols, self.miss_rate
        )


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for every row.

    Documents match if the Jaccard similarity of their shingle sets reaches the threshold. Each
    connected component is identified by its smallest id, and the document with that id is kept.
    Null texts and texts with no words never match.

    Rows with the same id are evaluated separately by their text. A row with a null id is matched
    like any other, but is kept only if every id in its group is null. Other columns are ignored.
    """
    groups = _build_duplicate_groups(
        with_row_key(docs.select("doc_id", "text")), similarity
    )
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows kept by `near_duplicate_groups`, deduplicated on id and text."""
    df = with_row_key(rename_passthrough_columns(docs, "doc_id", "text"))
    retained_keys = _get_retained_keys(
        df.select("doc_id", "text", *ROW_KEY), similarity
    )
    return restore(
        df.join(retained_keys, ROW_KEY, "left_semi").dropDuplicates(ROW_KEY), docs
    )


@stored_step
def _get_retained_keys(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    return _build_duplicate_groups(texts, similarity).filter("kept").select(*ROW_KEY)


def _build_duplicate_groups(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    sketches = _compute_sketches(texts, similarity)
    # Assign node ids at write time so that a task retry can't give one node two different ids.
    nodes = store(
        sketches.filter(col("n_shingles") > 0)
        .groupBy("digest", *_SKETCH_COLUMNS)
        .agg(
            F.min("doc_id").alias("first_id"), F.min(struct(*ROW_KEY)).alias("example")
        )
        .withColumn("node", monotonically_increasing_id())
    )
    assignments = _find_components(nodes, texts, similarity)
    min_ids = assignments.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    components = join_aggregate(assignments, min_ids, "component").select(
        "digest", "component_id"
    )
    component_id = coalesce("component_id", "doc_id")
    return sketches.join(components, "digest", "left").withColumns(
        {"component_id": component_id, "kept": col("doc_id").eqNullSafe(component_id)}
    )


@stored_step
def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    index = similarity.index()

    def build_sketch(shingles: np.ndarray) -> tuple:
        digest = xxh3_128_digest(shingles)
        return len(shingles), digest, index.signature(shingles), parity_bitmap(shingles)

    @arrow_udf("n_shingles long, digest binary, signature binary, parity binary")
    def sketch(batch: pa.Array) -> pa.Array:
        fields = {
            "n_shingles": "int64",
            **dict.fromkeys(["digest", *_SKETCH_COLUMNS[1:]], "binary"),
        }
        sets = shingle_sets(batch, similarity.shingle_words)
        return pa.array(map(build_sketch, sets), pa.struct(fields))

    sketches = texts.withColumn("sketch", sketch.asNondeterministic()("text"))
    return sketches.select("doc_id", *ROW_KEY, "sketch.*")


@stored_step
def _find_components(
    nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each node's ``digest``, ``first_id`` and ``component`` (a representative node)."""
    members = _get_bucket_members(nodes, texts, similarity.index())
    no_candidates = array().cast("array<long>")
    request_pair = array(
        _build_verification_request("node", array("leader")),
        _build_verification_request("leader", no_candidates),
    )
    requests = members.filter("node != leader").select(inline(request_pair))
    followers = store(
        _verify_candidates(requests, members, similarity).toDF("node", "label")
    )

    def with_labels(df: DataFrame) -> DataFrame:
        return df.join(followers, "node", "left").withColumn(
            "label", coalesce("label", "node")
        )

    # Run connected components on labels only. A follower that is not itself a leader inherits the
    # component of its label.
    leader_edges = followers.join(
        followers.select(col("label").alias("node")).distinct(), "node"
    )
    edges = _verify_candidates(
        _hamming_join(with_labels(members), similarity), members, similarity
    )
    endpoints = store(edges.union(leader_edges)).select(array("*").alias("link"))
    components = connected_components(
        endpoints.withColumn("label", explode("link")), "label", "link"
    )
    return join_aggregate(with_labels(nodes), components, "label", "left").select(
        "digest", "first_id", coalesce("component", "label").alias("component")
    )


def _build_verification_request(node_col: str, candidates: Column) -> Column:
    fields = {
        "tile": col("block"),
        "node": col(node_col),
        "label": col(node_col),
        "partners": candidates,
    }
    return struct(*[value.alias(name) for name, value in fields.items()])


@stored_step
def _get_bucket_members(
    nodes: DataFrame, texts: DataFrame, index: HammingIndex
) -> DataFrame:
    """Return the nodes that share ``keys``, with their ``text``, ``leader`` and ``block``.

    Each leader's followers are hash-partitioned into blocks.
    """
    indexed = _with_shared_keys(nodes, index)
    entries = indexed.select(
        "node", "n_shingles", "centrality", explode("keys").alias("key")
    )
    bucket_leaders = entries.groupBy("key").agg(
        F.max(struct("centrality", "node")).node.alias("best")
    )
    size_bytes = greatest(8 * F.max("n_shingles"), lit(_BLOCK_BYTES // _BLOCK_TEXTS))
    node_leaders = store(
        join_aggregate(entries, bucket_leaders, "key")
        .groupBy("node")
        .agg(mode("best", True).alias("leader"), size_bytes.alias("size"))
    )
    block_counts = node_leaders.groupBy("leader").agg(
        ceil(F.sum("size") / _BLOCK_BYTES).alias("n_blocks")
    )
    block = xxhash64("leader", pmod(xxhash64("node"), "n_blocks")).alias("block")
    return (
        join_aggregate(node_leaders, block_counts, "leader")
        .join(indexed, "node")
        .select("node", "leader", block, "keys", *_SKETCH_COLUMNS, "example.*")
        .join(texts.select(*ROW_KEY, "text"), ROW_KEY)
        .dropDuplicates(ROW_KEY)
    )


@stored_step
def _with_shared_keys(nodes: DataFrame, index: HammingIndex) -> DataFrame:
    """Return the nodes that share ``keys``, with their summed bucket sizes as ``centrality``."""

    def build_entries(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for part in pa.table(batch).to_batches(TILE_SIDE):
            keys = index.keys(index.symbols(part["signature"]))
            yield np.column_stack(
                [keys.ravel(), part["node"].to_numpy().repeat(index.n_keys)]
            )

    signatures = nodes.select("node", "signature")
    entries = store(
        find_duplicate_key_entries(
            signatures, build_entries, ["node"], nodes.count() * index.n_keys
        )
    )
    keys_per_node = (
        join_aggregate(entries, entries.groupBy("key").count(), "key")
        .groupBy("node")
        .agg(collect_list("key").alias("keys"), F.sum("count").alias("centrality"))
    )
    return nodes.join(keys_per_node, "node")


def _hamming_join(labelled_nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build verification requests for pairs of nodes within the radius that have different labels.

    Nodes with a bucket's most frequent label are not compared with each other.
    """
    entries = labelled_nodes.select("node", "label", explode("keys").alias("key"))
    buckets = (
        entries.groupBy("key", "label")
        .count()
        .groupBy("key")
        .agg(
            F.max(struct("count", "label")).label.alias("commonest"),
            (F.sum("count") - F.max("count")).alias("n_others"),
            F.sum("count").alias("n_nodes"),
        )
        .filter(col("n_others") > 0)
    )
    membership = bucket_membership(
        col("label") != col("commonest"), "n_others", "n_nodes"
    )
    members = (
        join_aggregate(entries, buckets, "key")
        .groupBy("node")
        .agg(collect_list(membership).alias("memberships"))
        .join(labelled_nodes, "node")
        .select("node", "label", "block", *_SKETCH_COLUMNS, "memberships")
        .transform(in_tiles, "node")
    )
    schema = "tile long, node long, label long, partners array<long>"
    return map_tiles(
        members, lambda batch: _find_near_signatures(batch, similarity), schema
    )


def _find_near_signatures(
    tiles: pa.RecordBatch, similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Yield each node's candidate matches, grouped by pair of blocks.

    Each candidate also gets its own row so that its text is available for verification.
    """
    key, node, label, block = (
        tiles[name].to_numpy() for name in ("key", "node", "label", "block")
    )
    index = similarity.index()
    block_hash = mix64(block.view(np.uint64)).view(np.int64)
    symbols = index.symbols(tiles["signature"])
    parity = parity_words(tiles["parity"])
    size = tiles["n_shingles"].to_numpy()
    min_percent = similarity.min_percent
    for left, right in iter_tile_pairs(tiles):
        is_candidate = can_be_similar(
            parity[left], parity[right], size[left] + size[right], min_percent
        )
        is_candidate &= label[left] != label[right]
        left = left[is_candidate]
        right = right[is_candidate]
        near_idx = index.first_meeting(key[left], symbols[left], symbols[right])
        left, right = left[near_idx], right[near_idx]
        # Canonicalize the pair order so that the request always belongs to the larger node id.
        src, dst = np.where(node[left] > node[right], [left, right], [right, left])
        tile_ids = np.tile(block_hash[left] + block_hash[right], 2)
        requests = np.column_stack([tile_ids, np.concatenate([src, dst])])
        requests, request_idx = np.unique(requests, axis=0, return_inverse=True)
        order = np.argsort(request_idx[: len(src)])
        offsets = np.searchsorted(request_idx[order], np.arange(len(requests) + 1))
        candidates = pa.ListArray.from_arrays(offsets, node[dst[order]])
        columns = [
            requests[:, 0],
            node[requests[:, 1]],
            label[requests[:, 1]],
            candidates,
        ]
        yield pa.record_batch(columns, ["tile", "node", "label", "partners"])


def _verify_candidates(
    requests: DataFrame, members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare full shingle sets and return edges between the labels of matching nodes.

    Each text is shuffled once per tile that needs it.
    """
    candidates = array_distinct(flatten(collect_set("partners")))
    tile_requests = requests.groupBy("tile", "node", "label").agg(
        candidates.alias("partners")
    )

    def verify_tiles(tiles: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        starts = np.flatnonzero(is_run_start(tiles["tile"].to_numpy())).tolist()
        sets = shingle_sets(tiles["text"], similarity.shingle_words)
        rows = zip(
            *(tiles[name].to_pylist() for name in ("node", "label", "partners")), sets
        )
        edges = []
        for start, stop in zip(starts, [*starts[1:], len(tiles)]):
            edges += _find_spanning_edges(
                list(islice(rows, stop - start)), similarity.min_percent
            )
        node, neighbor = np.array(edges, np.int64).reshape(-1, 2).T
        yield pa.record_batch({"node": node, "neighbor": neighbor})

    with_texts = tile_requests.join(members.select("node", "text"), "node")
    return map_tiles(with_texts, verify_tiles, "node long, neighbor long")


def _find_spanning_edges(
    tile: list[tuple], min_percent: int
) -> Iterator[tuple[int, int]]:
    """Yield edges between the labels of similar nodes, skipping labels already connected."""
    nodes_by_id = {node: (label, shingles) for node, label, _, shingles in tile}
    components = {label: [label] for _, label, _, _ in tile}
    for _, label, candidates, shingles in tile:
        for other_label, other_shingles in map(nodes_by_id.get, candidates):
            smaller, larger = sorted(
                (components[label], components[other_label]), key=len
            )
            if smaller is not larger and _is_similar(
                shingles, other_shingles, min_percent
            ):
                larger += smaller
                components.update(dict.fromkeys(smaller, larger))
                yield label, other_label


def _is_similar(left: np.ndarray, right: np.ndarray, min_percent: int) -> bool:
    if 100 * min(len(left), len(right)) < min_percent * max(len(left), len(right)):
        return False
    merged = np.sort(np.concatenate([left, right]))
    n_common = np.count_nonzero(merged[1:] == merged[:-1])
    return 100 * n_common >= min_percent * (len(merged) - n_common)
