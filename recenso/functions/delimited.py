"""The CSV grammar shared by source files and deliveries, implemented as column expressions.

Records end with LF or CRLF. A cell that starts with a double quote may contain delimiters, line breaks
and doubled quotes. Backslashes, lone carriage returns and quotes elsewhere are literal characters.
Unlike with `from_csv`, the delimiter and the header can vary by row.
"""

from recenso.functions.text import quote_literal

# In order of preference.
DELIMITERS = (";", ",", "\t")
# A record must fit in memory, so a quote still open after this many bytes is treated as unclosed.
LONGEST_RECORD_BYTES = 128 * 2**20
UNCLOSED_QUOTE_MESSAGE = "has a quoted cell that is never closed"

# D is a placeholder for the delimiter. All quantifiers are possessive to prevent backtracking.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_CELL = rf'(?:"{_QUOTED_TEXT}"|(?!"))(?:[^D\r\n]++|\r(?!\n))*+'
_SIMPLE_CELL = r'(?:"[^"D]*+"|[^"D]*+)'
_EMPTY_LINES = r"(?:\r?\n)*+"
RECORD_PATTERN = f"{_CELL}(?:D{_CELL})*+"


def _substitute_delimiter(pattern: str, delimiter: str) -> str:
    return f"replace(r'{pattern}', 'D', {delimiter})"


def decode_utf8(content: str) -> str:
    """Decode bytes as UTF-8, stripping a leading byte-order mark. Invalid UTF-8 returns null."""
    return f"try_validate_utf8(string(IF(startswith({content}, X'EFBBBF'), substr({content}, 4), {content})))"


def decode_strictly(content: str, encoding: str) -> str:
    """Decode bytes with the given encoding, failing the query on invalid input."""
    is_utf8 = encoding.lower().replace("-", "") == "utf8"
    return (
        f"validate_utf8(string({content}))"
        if is_utf8
        else f"decode({content}, {quote_literal(encoding)})"
    )


def detect_delimiter(text: str) -> str:
    """Return the delimiter from `DELIMITERS` that occurs most often in the first non-empty line."""
    line = rf"regexp_extract({text}, r'\A{_EMPTY_LINES}([^\n]*+)')"
    candidates = [
        f"named_struct('rest', length(replace({line}, '{delimiter}')), 'rank', {rank}, 'delimiter', '{delimiter}')"
        for rank, delimiter in enumerate(DELIMITERS)
    ]
    return f"least({', '.join(candidates)}).delimiter"


def extract_first_record(text: str, delimiter: str) -> str:
    pattern = _substitute_delimiter(rf"\A{_EMPTY_LINES}({RECORD_PATTERN})", delimiter)
    return f"regexp_extract({text}, {pattern})"


def is_complete_record(line: str, delimiter: str) -> str:
    """Check that a line doesn't end inside a quoted cell."""
    pattern = _substitute_delimiter(rf"\A{RECORD_PATTERN}\z", delimiter)
    return f"""(NOT contains({line}, '"') OR {line} RLIKE {pattern})"""


def split_records(text: str, delimiter: str, num_columns: str | None = None) -> str:
    """Split text into an array of records, including the header and skipping empty lines.

    Parsing stops at an unclosed quote or a record without exactly `num_columns` cells, and the array ends with ''.
    """
    pattern = (
        rf"\G{_EMPTY_LINES}(?!\z)(?:({_CELL}(?:D{_CELL}){{N}}+)(?:\r?\n|\z)|(?s:.++))"
    )
    quantifier = f"string({num_columns} - 1)" if num_columns else "'0,'"
    return f"regexp_extract_all({text}, replace({_substitute_delimiter(pattern, delimiter)}, 'N', {quantifier}))"


def split_cells(record: str, delimiter: str) -> str:
    """Split a record into an array of unquoted strings.

    Most records have no embedded quotes or delimiters and take a fast path that uses a plain split.
    """
    simple_pattern = _substitute_delimiter(
        rf"\A{_SIMPLE_CELL}(?:D{_SIMPLE_CELL})*+\z", delimiter
    )
    fast_path = f"""split(replace({record}, '"'), {delimiter}, -1)"""

    quoted_content = rf"""regexp_replace(cell, r'\A"({_QUOTED_TEXT})"(?s:.*+)', '$1')"""
    trailing = rf"""regexp_replace(cell, r'\A"{_QUOTED_TEXT}"', '')"""
    unquoted = f"""IF(startswith(cell, '"'), replace({quoted_content}, '""', '"') || {trailing}, cell)"""
    cell_pattern = _substitute_delimiter(rf"\G({_CELL})D", delimiter)
    slow_path = f"transform(regexp_extract_all({record} || {delimiter}, {cell_pattern}), cell -> {unquoted})"
    return f"IF({record} RLIKE {simple_pattern}, {fast_path}, {slow_path})"
