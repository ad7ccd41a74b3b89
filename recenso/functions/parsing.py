"""Numeric parsing for census text. Non-numeric cells become null instead of raising an error."""

from recenso.catalog import Variable

_NUMBER_PATTERN = r"\A\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+\z"
_SIMPLE_DECIMAL_PATTERN = r"\A\d{1,18}+(?:,\d++)?+\z"


def parse_count(cell: str) -> str:
    """Parse an ASCII number as a bigint, rounding half away from zero: '12.5' is 13, '1e3' is 1000.

    Decimal commas, markers such as 'X' and values that overflow 64 bits return null. Nearly every cell
    contains only digits and skips the regex and the decimal cast, which cost several times as much as the scan.
    """
    # The decimal cast can't handle extreme exponents, so replace tiny values that round to zero anyway.
    sanitized = f"IF(abs(try_cast({cell} AS double)) < 0.25D, '0', {cell})"
    rounded = f"IF({cell} RLIKE r'{_NUMBER_PATTERN}', try_cast(try_cast({sanitized} AS decimal(20, 0)) AS bigint), NULL)"
    return f"IF(trim(LEADING '0123456789' FROM {cell}) = '', try_cast({cell} AS bigint), {rounded})"


def parse_decimal(cell: str) -> str:
    """Parse a number with a decimal comma or point as a finite double.

    Every comma is treated as a decimal point, so '1.234,5' returns null, as do '12d', 'NaN' and 'Infinity'.
    """
    normalized = f"replace({cell}, ',', '.')"
    value = f"try_cast({normalized} AS double)"
    is_finite_number = (
        f"{normalized} RLIKE r'{_NUMBER_PATTERN}' AND abs({value}) < double('Infinity')"
    )
    return f"IF({cell} RLIKE r'{_SIMPLE_DECIMAL_PATTERN}' OR ({is_finite_number}), {value}, NULL)"


PARSERS = {"bigint": parse_count, "double": parse_decimal}


def parse_variable(variable: Variable) -> str:
    """Parse a coded source column according to its type and alias it to its model name."""
    return f"{PARSERS[variable.type](variable.code)} AS {variable.name}"
