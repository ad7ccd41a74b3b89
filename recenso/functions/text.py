"""String expressions for codes and names.

Comparisons are exact: whitespace is significant, and only null or '' counts as blank.
"""


def quote_literal(value: str) -> str:
    """Quote and escape a Python string as a SQL literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quote_identifier(name: str) -> str:
    """Quote a column name that may contain arbitrary characters, such as one read from a header."""
    return "`" + name.replace("`", "``") + "`"


def blank_to_null(text: str) -> str:
    return f"nullif({text}, '')"


def is_non_empty(text: str) -> str:
    """Check that text is neither null nor empty, in a form that supports Parquet predicate pushdown."""
    return f"{text} <> ''"


def default_if_blank(text: str, default: str) -> str:
    """Replace null or empty text with the literal `default`."""
    return f"coalesce({blank_to_null(text)}, {quote_literal(default)})"


def composite_key(*codes: str) -> str:
    """Concatenate the non-null codes into a pipe-delimited key."""
    return f"concat_ws('|', {', '.join(codes)})"


def hash_columns(*columns: str) -> str:
    """Compute a 64-bit hash of the columns that is sensitive to the position of nulls."""
    return f"xxhash64({', '.join(f'{column}, isnull({column})' for column in columns)})"
