"""Find CSV record boundaries in parallel, even when quoted cells contain line breaks.

Whether a line ends inside a quoted cell depends only on the line and on whether it starts inside one.
Each chunk of a file therefore computes its lines' quote states for both possible initial states. Only
the chunks' final states need to be combined to determine the actual initial state of each chunk.
"""

from pyspark.sql import DataFrame, SparkSession

from recenso.functions.delimited import (
    LONGEST_RECORD_BYTES,
    UNCLOSED_QUOTE_MESSAGE,
    decode_strictly,
    is_complete_record,
)
from recenso.functions.text import quote_literal
from recenso.operators.grouping import aggregate
from recenso.operators.joins import BROADCAST_LIMIT_BYTES, apply_join_hint
from recenso.session import materialize

# Strips the trailing carriage return that a CRLF leaves on a line or record.
STRIP_LINE_END_EXPR = (
    r"IF(endswith(value, '\r'), left(value, length(value) - 1), value)"
)
# Each task processes about `TASK_BYTES`, in chunks of at most `PIECE_LINES` lines, regardless of input split size.
PIECE_LINES = 4096
TASK_BYTES = 32 * 2**20
_LINE_BYTES = "octet_length(value) + octet_length(file) + 64"


def read_lines(
    spark: SparkSession, paths: str | list[str], encoding: str = "UTF-8"
) -> DataFrame:
    """Read each line as `value`, with its source `file`. Within a file, (`split`, `line`) gives the line order."""
    return spark.read.text(paths, lineSep="\n").selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS line",
        f"{decode_strictly('binary(value)', encoding)} AS value",
    )


def _accumulate_quote_state(transitions: DataFrame, window: str) -> DataFrame:
    """Compose per-row quote state transitions into cumulative transitions over `window`.

    `outside` and `inside` indicate whether a row ends inside a quoted cell when it starts outside or
    inside one, respectively. Each transition preserves the state, inverts it or sets it to a constant.
    """
    over_clause = f"OVER ({window} ROWS UNBOUNDED PRECEDING)"
    return (
        transitions.selectExpr(
            "*", f"count_if(outside AND NOT inside) {over_clause} % 2 = 1 AS flipped"
        )
        .selectExpr(
            "*",
            f"last(IF(outside = inside, inside <> flipped, NULL), true) {over_clause} AS settled",
        )
        .selectExpr(
            "* EXCEPT (outside, inside, flipped, settled)",
            "coalesce(settled, false) <> flipped AS outside",
            "coalesce(settled, true) <> flipped AS inside",
        )
    )


def join_lines(lines: DataFrame, delimiter: str) -> DataFrame:
    """Reassemble multiline records from `read_lines` by appending continuation lines to each record's first line.

    Raises `ValueError` if a file ends inside a quoted cell.
    """
    chunk_keys = ["file", "split", "piece"]
    chunk_window = "PARTITION BY file, split, piece ORDER BY line"
    file_window = "PARTITION BY file ORDER BY split, piece"
    total_bytes = lines.selectExpr(f"sum({_LINE_BYTES})").first()[0] or 0
    num_partitions = max(
        2 * lines.rdd.getNumPartitions(), total_bytes // TASK_BYTES + 1
    )
    chunked_lines = lines.selectExpr(
        "*", f"line DIV {PIECE_LINES} AS piece"
    ).repartition(num_partitions, *chunk_keys)
    transitions = chunked_lines.selectExpr(
        "*",
        f"NOT {is_complete_record('value', quote_literal(delimiter))} AS outside",
        f"""NOT {is_complete_record(f"concat({quote_literal('"')}, value)", quote_literal(delimiter))} AS inside""",
    )
    # The record's first line for each initial state; null if the record starts in an earlier chunk.
    start_line_candidates = [
        f"max(IF(lag({state}, 1, {state == 'inside'}) OVER ({chunk_window}), NULL, line)) OVER ({chunk_window}) AS if_{state}"
        for state in ("outside", "inside")
    ]
    is_last_expr = f"lead(line) OVER ({chunk_window}) IS NULL AS is_last"
    line_states = materialize(
        _accumulate_quote_state(transitions, chunk_window).selectExpr(
            "*", *start_line_candidates, is_last_expr
        )
    )

    start_line_expr = "IF(continued, if_inside, if_outside)"
    local_start_expr = (
        f"IF({start_line_expr} IS NULL, NULL, struct(split, {start_line_expr} AS line))"
    )
    chunk_states = (
        _accumulate_quote_state(line_states.filter("is_last"), file_window)
        .selectExpr("*", f"lag(outside, 1, false) OVER ({file_window}) AS continued")
        .selectExpr("*", f"max({local_start_expr}) OVER ({file_window}) AS last_start")
        .selectExpr(
            *chunk_keys,
            "continued",
            f"lag(last_start) OVER ({file_window}) AS earlier_start",
        )
    )
    continuation_chunks = materialize(chunk_states.filter("continued"))
    continuation_bytes = (
        continuation_chunks.selectExpr("sum(octet_length(file) + 128)").first()[0] or 0
    )
    resolved_lines = line_states.join(
        apply_join_hint(continuation_chunks, continuation_bytes), chunk_keys, "left"
    ).selectExpr(
        *lines.columns,
        f"coalesce({local_start_expr}, earlier_start) AS start",
        "IF(continued, inside, outside) AS is_open",
    )
    is_record_start = "start = struct(split, line)"
    multiline_fragments = resolved_lines.filter(f"is_open OR NOT {is_record_start}")
    record_stats = aggregate(
        multiline_fragments,
        ["file", "start"],
        endless="every(is_open)",
        bytes="sum(octet_length(value) + 1)",
    )
    malformed_file, joined_bytes = record_stats.selectExpr(
        f"min(IF(endless OR bytes > {LONGEST_RECORD_BYTES}, file, NULL))",
        "coalesce(sum(bytes + octet_length(file) + 64), 0)",
    ).first()
    if malformed_file:
        raise ValueError(f"{malformed_file} {UNCLOSED_QUOTE_MESSAGE}")
    text_expr = (
        r"array_join(sort_array(collect_list(struct(split, line, value))).value, '\n')"
    )
    records, joined = resolved_lines.filter(is_record_start), aggregate(
        multiline_fragments, ["file", "start"], text=text_expr
    )
    if joined_bytes > BROADCAST_LIMIT_BYTES:
        records, joined = (
            df.repartition(num_partitions, "file", "start") for df in (records, joined)
        )
    records = records.join(
        apply_join_hint(joined, joined_bytes), ["file", "start"], "left"
    )
    return records.selectExpr("file", "split", "line", "coalesce(text, value) AS value")
