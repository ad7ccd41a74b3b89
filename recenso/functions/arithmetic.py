"""Ratio, mean and rounding expressions that return null for undefined results, regardless of ANSI mode."""


def all_positive(*measures: str) -> str:
    """Check that every measure is greater than zero. Nulls do not pass."""
    return " AND ".join(f"{measure} > 0" for measure in measures)


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide as doubles, returning null if the denominator is zero."""
    return f"try_divide(double({numerator}), double({denominator}))"


def cast_to_decimal(count: str) -> str:
    """Cast a count to decimal so that it can be summed exactly without overflow."""
    return f"CAST({count} AS decimal(20, 0))"


def deterministic_sum(value: str) -> str:
    """Aggregate: sum doubles so that the result is bit-identical regardless of row order.

    Values published in cents often add up to exactly half a cent, and a plain sum would round
    up on one run and down on the next. Each value is split into a high-order part and a remainder, both
    of which sum exactly at neighbourhood scale. For larger groups, accuracy matches a plain sum.
    """
    high_part = f"rint(({value}) * 65536D) / 65536D"
    return f"(sum({high_part}) + nanvl(sum(({value}) - {high_part}), 0D))"


def ratio_of_sums(numerator: str, denominator: str) -> str:
    """Aggregate: divide one sum by another. Each sum ignores nulls independently."""
    return safe_divide(f"sum(double({numerator}))", f"sum(double({denominator}))")


def weighted_mean(value: str, weight: str) -> str:
    """Aggregate: compute the weighted mean. A row with a null value still adds its weight to the denominator."""
    return safe_divide(
        deterministic_sum(f"({value}) * ({weight})"), deterministic_sum(weight)
    )


def weighted_mean_ignore_nulls(value: str, weight: str) -> str:
    """Aggregate: compute the weighted mean, assuming non-null values and positive weights.

    The result is clamped to the range of the values, so constant input returns exactly that constant.
    """
    return (
        f"least(greatest({weighted_mean(value, weight)}, min({value})), max({value}))"
    )


def spread(value: str) -> str:
    """Aggregate: compute the sample standard deviation, or null with fewer than two distinct values."""
    return f"IF(min({value}) < max({value}), stddev_samp({value}), NULL)"


def round_scaled(value: str, decimals: int) -> str:
    """Scale the double, round half away from zero and scale back.

    This rounds the binary value, so 1.005 gives 1.0; Spark's `round(x, 2)` rounds the decimal representation.
    """
    return f"round(({value}) * {10**decimals}D) / {10**decimals}D"


def number(value: float) -> str:
    """Format a finite Python or NumPy number as a full-precision SQL double literal."""
    return f"({float(value)!r}D)"


def clamp(value: str, low: float, high: float) -> str:
    """Clamp a value to [low, high]. Unlike plain `least` and `greatest`, this preserves nulls."""
    return f"IF(isnull({value}), NULL, least(greatest({value}, {number(low)}), {number(high)}))"


def uniform_hash(key: str) -> str:
    """Hash a key to a deterministic pseudo-random number in [0, 1)."""
    return f"(shiftrightunsigned(xxhash64({key}), 11) / {number(2**53)})"
