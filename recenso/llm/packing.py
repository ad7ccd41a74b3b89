"""Pack documents into training sequences, splitting only those that exceed the sequence capacity.

Ding et al., "Fewer Truncations Improve Language Modeling" (2024). A single bin-packing plan is computed
from the corpus-wide length histogram, which has at most `capacity` entries. Each piece is then
assigned a slot based on its rank among pieces of the same length.
"""

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recenso.llm.batches import sanitize_text
from recenso.llm.bin_completion import SEARCH_STEPS, BinPattern, plan_bins
from recenso.llm.tokens import END_ID, ID_BYTES, make_token_encoder
from recenso.operators.joins import broadcast_if_small
from recenso.operators.ordered import running_sums
from recenso.session import materialize, summary_frame

CAPACITY = 1024

_SLOTS_SCHEMA = "length long, first_rank long, end_rank long, per_sequence long, first_sequence long, first_offset long"


def split_into_pieces(
    docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, end_id: int = END_ID
) -> DataFrame:
    """Tokenize each row, append `end_id` and split the tokens into (doc_id, piece, start, length, ids) rows.

    Only documents longer than `capacity` are split, and only the first piece may be shorter than that.
    Null or empty text yields a single one-token piece. Duplicate rows and null ids get no special handling.
    """
    encode_udf = F.arrow_udf(
        make_token_encoder(docs.sparkSession, vocabulary, end_id), "binary"
    )
    encoded = docs.select("doc_id", encode_udf(sanitize_text()).alias("ids"))
    last_token_index = f"(octet_length(ids) DIV {ID_BYTES} - 1)"
    pieces = encoded.selectExpr(
        "*", f"explode(sequence(0, int({last_token_index} DIV {capacity}))) AS piece"
    )
    pieces = pieces.selectExpr(
        "*", f"{last_token_index} % {capacity} + 1 + piece * {capacity}L AS end"
    )
    pieces = pieces.selectExpr(
        "*",
        f"greatest(end - {capacity}, 0) AS start",
        f"least(end, {capacity}) AS length",
    )
    ids_expr = (
        f"substring(ids, int({ID_BYTES} * start + 1), int({ID_BYTES} * length)) AS ids"
    )
    return pieces.selectExpr("doc_id", "piece", "start", "length", ids_expr)


def _build_slots(plan: Counter[BinPattern]) -> list[tuple[int, ...]]:
    """Build one row per bin pattern and piece length, mapping a range of ranks to sequences and offsets."""
    slots = []
    next_rank = Counter()
    first_sequence = 0
    for pattern, num_sequences in sorted(plan.items(), reverse=True):
        offset = 0
        for length, per_sequence in Counter(pattern).items():
            first_rank = next_rank[length]
            next_rank[length] += num_sequences * per_sequence
            slots.append(
                (
                    length,
                    first_rank,
                    next_rank[length],
                    per_sequence,
                    first_sequence,
                    offset,
                )
            )
            offset += length * per_sequence
        first_sequence += num_sequences
    return slots


def pack_pieces(
    pieces: DataFrame, capacity: int = CAPACITY, search_steps: int = SEARCH_STEPS
) -> DataFrame:
    """Assign each (doc_id, piece, length, ...) row a `sequence_id` and an `offset`, zero-based and without gaps.

    Existing columns with those two names are overwritten, and all others are preserved. Pieces of equal
    length are assigned in (doc_id, piece) order, and each duplicate row gets its own slot. Empty input
    yields empty output. Raises `ValueError` if a length isn't between 1 and `capacity`.
    """
    pieces = pieces.drop("sequence_id", "offset")
    pieces = materialize(
        pieces.selectExpr(
            "length", "doc_id", "piece", "1L AS pieces", "struct(*) AS row"
        )
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces don't have a length between 1 and {capacity}."
        )
    slots = summary_frame(
        pieces.sparkSession,
        _build_slots(plan_bins(histogram, capacity, search_steps)),
        _SLOTS_SCHEMA,
    )

    ranked = running_sums(pieces, ["length"], ["doc_id", "piece"], ["pieces"])
    joined = ranked.join(broadcast_if_small(slots), "length")
    return joined.filter(
        "pieces_before >= first_rank AND pieces_before < end_rank"
    ).selectExpr(
        "row.*",
        "first_sequence + (pieces_before - first_rank) DIV per_sequence AS sequence_id",
        "first_offset + (pieces_before - first_rank) % per_sequence * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated `ids` and the `doc_ids` and `offsets` of its pieces."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces)
    ids_expr = (
        "aggregate(pieces.ids, X'', (earlier, ids) -> concat(earlier, ids)) AS ids"
    )
    return sequences.selectExpr(
        "sequence_id", ids_expr, "pieces.doc_id AS doc_ids", "pieces.offset AS offsets"
    )
