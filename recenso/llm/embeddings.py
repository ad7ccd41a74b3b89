"""Find near-duplicate vectors using learned binary codes, multi-index hashing and exact cosine similarity.

Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing" (2012). Identical
vectors are first deduplicated into one weighted node. Candidate search uses only the codes, and vectors
are joined back only for nodes that have a candidate. Skewed buckets are split into blocks, and each
pair of blocks forms a tile. Tiles emit neighbour counts and spanning edges rather than all matching pairs.
"""

from collections.abc import Iterator
from itertools import pairwise
from statistics import mode

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recenso.llm.batches import iter_key_aligned_batches
from recenso.llm.binary_codes import BinaryEncoder, fit_binary_encoder
from recenso.llm.clusters import UnionFind, label_components
from recenso.llm.corpus import hash_sample
from recenso.operators.grouping import aggregate
from recenso.operators.joins import join_lookup
from recenso.session import materialize, summary_frame

MIN_COSINE = 0.98
RECALL = 0.9995
SAMPLE_SIZE = 4096
BLOCK_ROWS = 512
KEYS_PER_STEP = 2**20
# Key width scales with the largest label group, so that its buckets hold about 2**4 unrelated vectors.
KEY_BITS = range(16, 31)
BUCKET_BITS = 4

_BUCKET = ["label", "dimensions", "table", "key"]
_TILE = [*_BUCKET, "low_block", "high_block"]
_LINKS_SCHEMA = "node long, other long, links long"


def _is_valid_vector(vector: Column) -> Column:
    """Check that a vector has a nonzero norm and no null or non-finite components."""
    squared_norm = F.aggregate(
        vector, F.lit(0.0), lambda acc, x: acc + x.cast("double") ** 2
    )
    return F.coalesce((squared_norm > 0) & (squared_norm < float("inf")), F.lit(False))


def _resize_vectors(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Convert vectors to a fixed-width matrix. Shorter ones are zero-padded; longer ones wrap around and are summed."""
    row_indices = vectors.value_parent_indices().to_numpy()
    offsets = vectors.offsets.to_numpy()
    flat_indices = (
        row_indices * dimensions
        + (np.arange(offsets[0], offsets[-1]) - offsets[row_indices]) % dimensions
    )
    return np.bincount(
        flat_indices, vectors.flatten().to_numpy(), len(vectors) * dimensions
    ).reshape(-1, dimensions)


def _iter_candidate_pairs(
    tiles: pa.RecordBatch, offsets: np.ndarray, radius: int
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield the row slice and candidate pair mask of each tile that has candidates.

    Each pair is assigned to the first table in which its keys match, so it is emitted only once.
    """
    keys = tiles["keys"].flatten().to_numpy().reshape(len(tiles), -1)
    table, block, low_block, high_block = (
        tiles[name].to_numpy() for name in ("table", "block", "low_block", "high_block")
    )
    for start, end in pairwise(offsets.tolist()):
        size = end - start
        pair_mask = np.triu(np.ones((size, size), bool), 1)
        distances = 0
        step = max(KEYS_PER_STEP // size**2, 1)
        for key_start in range(0, keys.shape[1], step):
            key_chunk = keys[start:end, key_start : key_start + step].T.copy()
            differences = key_chunk[:, :, None] ^ key_chunk[:, None]
            pair_mask &= differences[: max(table[start] - key_start, 0)].all(axis=0)
            distances += np.bitwise_count(differences).sum(axis=0, dtype=np.int16)
        pair_mask &= distances <= radius
        if low_block[start] != high_block[start]:
            pair_mask &= block[start:end, None] != block[None, start:end]
        if pair_mask.any():
            yield slice(start, end), pair_mask


def _assign_tiles(
    nodes_df: DataFrame, encoder: BinaryEncoder, block_rows: int
) -> DataFrame:
    """Replicate each node's binary code to its tiles in every bucket that holds more than one node."""

    @F.arrow_udf("array<int>")
    def compute_keys(vectors: pa.Array) -> pa.Array:
        keys = encoder.keys(_resize_vectors(vectors, len(encoder.centre)))
        return pa.ListArray.from_arrays(
            np.arange(0, keys.size + 1, encoder.tables), keys.ravel()
        )

    codes_df = materialize(
        nodes_df.select(
            "node", "label", "dimensions", compute_keys("embedding").alias("keys")
        )
    )
    entries_df = codes_df.selectExpr("*", "posexplode(keys) AS (table, key)")
    buckets_df = aggregate(entries_df, _BUCKET, size="count(*)").filter("size > 1")
    num_blocks_sql = f"ceil(size / {block_rows})"
    entries_df = join_lookup(entries_df, buckets_df, _BUCKET).selectExpr(
        "*",
        f"pmod(xxhash64(node), {num_blocks_sql}) AS block",
        f"explode(sequence(0, {num_blocks_sql} - 1)) AS partner",
    )
    tile_columns = [
        "least(block, partner) AS low_block",
        "greatest(block, partner) AS high_block",
    ]
    return entries_df.selectExpr(*_BUCKET, *tile_columns, "block", "node", "keys")


def _find_similarity_links(
    nodes_df: DataFrame, encoder: BinaryEncoder, min_cosine: float, block_rows: int
) -> DataFrame:
    """Return (node, other, links) per tile: each linked node, its local component root and its matching vector count."""

    def filter_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tiles, offsets in iter_key_aligned_batches(batches, _TILE):
            has_candidate = np.zeros(len(tiles), bool)
            for rows, pair_mask in _iter_candidate_pairs(
                tiles, offsets, encoder.radius
            ):
                has_candidate[rows] = pair_mask.any(axis=0) | pair_mask.any(axis=1)
            yield tiles.filter(has_candidate)

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tiles, offsets in iter_key_aligned_batches(batches, _TILE):
            node_ids = tiles["node"].to_numpy()
            copies = tiles["copies"].to_numpy()
            root_ids = node_ids.copy()
            link_counts = np.zeros(len(tiles), np.int64)
            for rows, pair_mask in _iter_candidate_pairs(
                tiles, offsets, encoder.radius
            ):
                vectors = (
                    tiles["embedding"][rows]
                    .flatten()
                    .to_numpy()
                    .astype(float)
                    .reshape(len(pair_mask), -1)
                )
                norms = np.linalg.norm(vectors, axis=1)
                pair_mask &= vectors @ vectors.T / np.outer(norms, norms) >= min_cosine
                union_find = UnionFind(len(pair_mask))
                union_find.link(*np.nonzero(pair_mask))
                root_ids[rows], link_counts[rows] = (
                    node_ids[rows][union_find.roots],
                    (pair_mask | pair_mask.T) @ copies[rows],
                )
            yield pa.record_batch(
                {"node": node_ids, "other": root_ids, "links": link_counts}
            ).filter(link_counts > 0)

    def partition_by_tile(df: DataFrame) -> DataFrame:
        return df.repartition(*_TILE).sortWithinPartitions(*_TILE)

    tiles_df = _assign_tiles(nodes_df, encoder, block_rows)
    candidates_df = partition_by_tile(tiles_df).mapInArrow(
        filter_candidates, tiles_df.schema
    )
    return partition_by_tile(
        candidates_df.join(nodes_df.select("node", "copies", "embedding"), "node")
    ).mapInArrow(verify_candidates, _LINKS_SCHEMA)


def cluster_embeddings(
    vectors_df: DataFrame,
    min_cosine: float = MIN_COSINE,
    recall: float = RECALL,
    sample_size: int = SAMPLE_SIZE,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return (vec_id, n_links, component_id, kept) for every (vec_id, embedding, label) row.

    Vectors with the same label and dimension are linked if their double-precision cosine similarity is at
    least `min_cosine`. There are no false positives, and about `recall` of the pairs at the threshold are
    found. The encoder is fitted on at most `sample_size` distinct vectors, but every vector is indexed.

    `component_id` is the smallest vec_id in the connected component, and `kept` flags that vector. Rows
    with a null label, or a vector that is null, empty, zero or has a null or non-finite component, are never
    linked. Duplicate rows count as copies of each other. Rows with a null id can be linked but are never
    kept. Empty input produces no rows, and other columns are ignored.
    """
    digest = F.struct(
        F.xxhash64("embedding").alias("low"),
        F.xxhash64(F.lit(1), "embedding").alias("high"),
    )
    is_valid = F.col("label").isNotNull() & _is_valid_vector(F.col("embedding"))
    hashed_df = vectors_df.select(
        "vec_id", "label", "embedding", digest.alias("digest"), is_valid.alias("usable")
    )
    aggregations = {
        "embedding": "first(embedding)",
        "copies": "count(*)",
        "first_id": "min(vec_id)",
    }
    nodes_df = aggregate(
        hashed_df.filter("usable"), ["label", "digest"], **aggregations
    )
    nodes_df = materialize(
        nodes_df.selectExpr(
            "*",
            "size(embedding) AS dimensions",
            "monotonically_increasing_id() AS node",
        )
    )

    max_group_size = (
        nodes_df.groupBy("label").count().selectExpr("max(count)").first()[0]
    )
    links_df = summary_frame(vectors_df.sparkSession, [], _LINKS_SCHEMA)
    if max_group_size:
        sample_df = hash_sample(nodes_df, F.col("digest.low"), sample_size)
        sample = sample_df.select("embedding").toArrow()["embedding"].combine_chunks()
        key_bits = min(
            max(max_group_size.bit_length() - BUCKET_BITS, KEY_BITS[0]), KEY_BITS[-1]
        )
        encoder = fit_binary_encoder(
            _resize_vectors(sample, mode(sample.value_lengths().to_pylist())),
            key_bits,
            min_cosine,
            recall,
        )
        links_df = materialize(
            _find_similarity_links(nodes_df, encoder, min_cosine, block_rows)
        )

    link_counts_df = nodes_df.join(
        aggregate(links_df, ["node"], links="sum(links)"), "node", "left"
    ).selectExpr(
        "node",
        "first_id",
        "label",
        "digest",
        "true AS usable",
        "copies - 1 + coalesce(links, 0) AS n_links",
    )
    clustered_df = join_lookup(
        hashed_df.drop("embedding"),
        label_components(link_counts_df, links_df),
        ["label", "digest", "usable"],
        "left",
    )
    return clustered_df.selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
        "coalesce(vec_id = component_id, vec_id IS NOT NULL) AS kept",
    )
