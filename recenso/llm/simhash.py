"""Near-duplicate detection with SimHash (Charikar 2002; Manku, Jain and Das Sarma 2007)."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recenso.llm.batches import to_bytes_list, map_texts
from recenso.llm.clusters import label_components
from recenso.llm.corpus import document_key, join_documents, exclude_documents
from recenso.llm.trie_join import BITS, NODE_SIZE, find_spanning_links
from recenso.operators.grouping import aggregate
from recenso.operators.joins import join_lookup
from recenso.session import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
# The largest batch size that can't overflow a 16-bit counter.
SHINGLES_PER_STEP = 2**16 - 1


def compute_simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the signed 64-bit SimHash of UTF-8 text: a bit is set if over half of the shingles' XXH64 hashes set it.

    Text is split on ASCII whitespace, with A-Z lowercased. Text with fewer than `shingle_words` words
    forms a single shingle, and text with no words has fingerprint zero.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_STEP):
        bits = np.unpackbits(hashes[start : start + SHINGLES_PER_STEP].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def cluster_by_simhash(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    node_size: int = NODE_SIZE,
) -> DataFrame:
    """Cluster near-duplicates and return (document, fingerprint, cluster, component_id) for every row.

    Fingerprints within Hamming distance `max_distance` are linked. `component_id` is the smallest doc_id
    in the connected component, and `cluster` is that document's key. Null and empty texts have fingerprint
    zero and are linked normally. Duplicate rows are preserved. A row with a null id is also linked, but only
    represents a cluster whose ids are all null. Empty input yields empty output; other columns are ignored.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_simhash(text, shingle_words) for text in to_bytes_list(texts)],
            pa.int64(),
        )

    fingerprints = materialize(
        docs.select(
            document_key(), map_texts(compute_fingerprints, "long").alias("node")
        )
    )
    first_id_expr = "min(struct(document.doc_id IS NULL AS nameless, document))"
    nodes = materialize(aggregate(fingerprints, ["node"], first_id=first_id_expr))
    clusters = label_components(
        nodes, find_spanning_links(nodes, max_distance, node_size)
    )
    return join_lookup(fingerprints, clusters, ["node"]).selectExpr(
        "document",
        "node AS fingerprint",
        "component_id.document AS cluster",
        "component_id.document.doc_id AS component_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate to exactly one row per SimHash cluster, keeping the one with the smallest id and all its columns."""
    members = cluster_by_simhash(docs, shingle_words, max_distance)
    doc_stats = aggregate(
        members, ["document"], leads="any(document = cluster)", rows="count(*)"
    )
    duplicates = materialize(doc_stats.filter("NOT leads OR rows > 1"))
    representative_copies = join_documents(
        docs, duplicates.filter("leads"), "left_semi"
    )
    representatives = representative_copies.groupBy("document").agg(
        F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
    )
    return exclude_documents(docs, duplicates).union(representatives.select("row.*"))
