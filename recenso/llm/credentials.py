"""Detect and mask secrets by pairing the parts of a credential, using only DataFrame functions.

A credential consists of a secret and the identifier or endpoint it belongs to. Strong parts are
reported on their own. Weak parts, such as a short password, a username or a URL, are only reported
if an interval join finds a complementary part nearby in the same scope. A scope ends at a blank
line or a configuration section header.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recenso.llm.corpus import document_key, join_documents
from recenso.operators.grouping import aggregate
from recenso.session import materialize

MAX_PAIR_DISTANCE = 200
MASK = "[REDACTED]"


@dataclass(frozen=True)
class CredentialPattern:
    """A detection rule for one kind of credential part.

    Group 1 of `regex` captures the part and must end the match. Matches are leftmost and non-overlapping.
    A part needs at least `shortest` characters, or at least `strong_from` to be reported on its own.
    """

    kind: str
    role: str
    regex: str
    shortest: int = 1
    strong_from: int | None = None


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_HOST_PATTERN = r"[A-Za-z0-9][A-Za-z0-9.-]*[A-Za-z0-9](?::[0-9]+)?"

PATTERNS = (
    CredentialPattern(
        "assign",
        "secret",
        rf"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        shortest=4,
        strong_from=12,
    ),
    CredentialPattern("access", "identifier", r"(AKIA[A-Z0-9]{14,})", strong_from=18),
    CredentialPattern("hex", "secret", r"([0-9a-f]{16,})", strong_from=16),
    CredentialPattern(
        "passphrase",
        "secret",
        rf"(?i)(?:pwd|pass(?:phrase)?|(?:access|private|secret)_?key){_ASSIGNMENT_PATTERN}([^\s\"',;\[\]]+)",
        shortest=4,
    ),
    CredentialPattern(
        "opaque",
        "secret",
        r"(?<![A-Za-z0-9+/])(?=[a-z0-9+/]{0,39}[A-Z])([A-Za-z0-9+/]{40})(?![A-Za-z0-9+/=])",
    ),
    CredentialPattern("login", "secret", r"://([A-Za-z0-9._-]+:[^\s/@]+)(?=@)"),
    CredentialPattern(
        "account",
        "identifier",
        rf"(?i)(?:user(?:_?name|_?id)?|login|(?:client|account|app|key)_?s?id){_ASSIGNMENT_PATTERN}([A-Za-z0-9@._-]+)",
        shortest=3,
    ),
    CredentialPattern("url", "endpoint", rf"://(?:[^\s/@]*@)?({_HOST_PATTERN})"),
    CredentialPattern(
        "host",
        "endpoint",
        rf"(?i)(?:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}(?![a-z]+://)({_HOST_PATTERN})",
    ),
    CredentialPattern(
        "break", "scope", r"(\n[\x20\t\r]*(?=\n|\[[^\[\]\n]{1,80}\]\r?\n))"
    ),
)
STRONG_KINDS = tuple(pattern.kind for pattern in PATTERNS if pattern.strong_from)


def _get_pattern_field(field: str) -> Column:
    return F.array(*(F.lit(getattr(pattern, field)) for pattern in PATTERNS))[
        F.col("pattern")
    ].alias(field)


def _text_lengths(text: Column) -> Column:
    return F.struct(F.length(text).alias("chars"), F.octet_length(text).alias("bytes"))


def _extract_match_lengths(pattern_index: int, pattern: CredentialPattern) -> Column:
    """Return the lengths of the preceding gap, the full match and the captured part for each match, in order."""
    regex = F.lit(pattern.regex)
    parts = F.col(pattern.kind)
    segments = F.arrays_zip(
        F.slice(F.split("text", regex), 1, F.size(parts)).alias("gap"),
        F.regexp_extract_all("text", regex, 0).alias("match"),
        parts.alias("part"),
    )

    def measure_segment(segment: Column, ordinal: Column) -> Column:
        lengths = (
            _text_lengths(segment[name]).alias(name)
            for name in ("gap", "match", "part")
        )
        return F.struct(
            F.lit(pattern_index).alias("pattern"), ordinal.alias("ordinal"), *lengths
        )

    return F.when(F.size(parts) > 0, F.transform(segments, measure_segment)).otherwise(
        F.array()
    )


def find_candidate_parts(docs_df: DataFrame) -> DataFrame:
    """Return every candidate credential part with its scope and its span in code points and bytes.

    `match_start` is the code point offset of the full match, such as the keyword of an assignment.
    Spark's regex extraction returns no offsets, so they are computed as running sums of match and
    gap lengths. Only those lengths are shuffled, and only for texts that contain a part.
    """
    part_columns = [
        F.regexp_extract_all("text", F.lit(pattern.regex), 1).alias(pattern.kind)
        for pattern in PATTERNS
    ]
    has_parts = (
        F.greatest(
            *(F.size(pattern.kind) for pattern in PATTERNS if pattern.role != "scope")
        )
        > 0
    )
    match_lengths = F.when(
        has_parts,
        F.concat(
            *(
                _extract_match_lengths(*indexed_pattern)
                for indexed_pattern in enumerate(PATTERNS)
            )
        ),
    )
    matches_df = (
        docs_df.select(document_key(), "text", *part_columns)
        .select("document", F.inline(match_lengths))
        .distinct()
    )

    running_window = (
        Window.partitionBy("document", "pattern")
        .orderBy("ordinal")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offsets_df = matches_df.repartition("document").select(
        "document",
        "pattern",
        "match",
        "part",
        *map(_get_pattern_field, ("kind", "role", "shortest", "strong_from")),
        F.sum(F.col("gap.chars") + F.col("match.chars"))
        .over(running_window)
        .alias("end"),
        F.sum(F.col("gap.bytes") + F.col("match.bytes"))
        .over(running_window)
        .alias("byte_end"),
    )
    scoped_df = offsets_df.withColumn(
        "scope",
        F.expr("count_if(role = 'scope') OVER (PARTITION BY document ORDER BY end)"),
    )
    return scoped_df.filter("role <> 'scope' AND part.chars >= shortest").selectExpr(
        *("document", "scope", "pattern", "kind", "role"),
        "coalesce(part.chars >= strong_from, false) AS strong",
        *(
            "end - part.chars AS start",
            "end",
            "byte_end - part.bytes AS byte_start",
            "byte_end",
        ),
        "end - match.chars AS match_start",
    )


def find_secrets(
    docs_df: DataFrame, max_distance: int = MAX_PAIR_DISTANCE
) -> DataFrame:
    """Return one row per reported part, with the columns of `find_candidate_parts` plus `partner_start`.

    `partner_start` is the start of the nearest complementary part within `max_distance` code points in
    the same scope; ties go to the earlier part. Strong parts are reported even without a partner.
    Spans are zero-based and end-exclusive. Null and empty texts produce no rows. Rows are deduplicated
    by id and text, and null ids are treated like any other. Other columns are ignored.
    """
    parts_df = materialize(find_candidate_parts(docs_df))

    def explode_bins(margin: int) -> str:
        """Build SQL that bins parts by offset, so the interval join only compares nearby parts."""
        return f"explode(sequence(greatest(start - {margin}, 0) DIV {max_distance}, (end + {margin}) DIV {max_distance})) AS cell"

    probes_df = parts_df.selectExpr(
        "*", "role <> 'secret' AS secret", explode_bins(max_distance)
    )
    partners_df = parts_df.selectExpr(
        "document",
        "scope",
        "role = 'secret' AS secret",
        explode_bins(0),
        "start AS other_start",
        "end AS other_end",
    )
    gap_sql = "greatest(other_start - end, start - other_end)"
    paired_df = aggregate(
        probes_df.join(partners_df, ["document", "scope", "secret", "cell"], "left"),
        parts_df.columns,
        partner_start=f"min(IF({gap_sql} BETWEEN 0 AND {max_distance}, struct({gap_sql} AS gap, other_start), NULL)).other_start",
    )
    return paired_df.filter("strong OR partner_start IS NOT NULL")


def mask_secrets(
    docs_df: DataFrame, max_distance: int = MAX_PAIR_DISTANCE, mask: str = MASK
) -> DataFrame:
    """Replace each contiguous span of reported parts in `text` with `mask`, preserving all rows and columns.

    If present, `n_chars` is updated for masked texts. Rows without findings, including null texts, are unchanged.
    """
    window_sql = "PARTITION BY document ORDER BY byte_start, pattern ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    findings_df = find_secrets(docs_df, max_distance).selectExpr(
        "*", f"max(byte_end) OVER ({window_sql}) AS covered"
    )
    gap_sql = "struct(coalesce(covered, 0) AS start, byte_start - coalesce(covered, 0) AS size)"
    gaps_sql = f"sort_array(collect_list(IF(covered >= byte_start, NULL, {gap_sql})))"
    unmasked_spans_df = aggregate(
        findings_df,
        ["document"],
        kept=f"{gaps_sql} || array(struct(max(byte_end) AS start, {2**31 - 1}L AS size))",
    )

    # Slicing by byte offset takes constant time per segment, whereas slicing by code point would rescan the text.
    joined_df = join_documents(docs_df, unmasked_spans_df, "left").selectExpr(
        "*", "explode(array(binary(row.text))) AS bytes"
    )
    segments = F.expr(
        "transform(kept, gap -> string(substring(bytes, int(gap.start + 1), int(gap.size))))"
    )
    masked_df = joined_df.select("row", F.array_join(segments, mask).alias("masked"))
    row = F.col("row").withField("text", F.coalesce("masked", "row.text"))
    if "n_chars" in docs_df.columns:
        length = F.length("masked").cast(docs_df.schema["n_chars"].dataType)
        row = row.withField("n_chars", F.coalesce(length, "row.n_chars"))
    return masked_df.select(F.inline(F.array(row)))
