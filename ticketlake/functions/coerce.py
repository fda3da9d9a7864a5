"""Lenient type coercion for raw strings. Unparseable values become null instead of failing the job."""

from ticketlake.functions.columns import Sql, let, sql_string

_INTEGER = r"^[+-]?\d+\z"
_DECIMAL = r"^ *+[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)? *\z"
_HUGE_EXPONENT = r"[eE][+-]?0*+\d{6}"
_SIGNED_YEAR = r"(?<!\d)\+\d{5}"
_ISO_TIME = r"^(?!0000)\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?\z"


def whole_number(text: Sql) -> Sql:
    """Parse a numeric string as a BIGINT if it is an exact integer (``' 3 '``, ``3.0``, ``1e3``), else return null.

    A decimal cast rounds to the nearest integer, which is accepted only if its significant digits match the input.
    This rare fallback runs in a lambda, which keeps the generated code for wide rows small enough for the JIT.
    """
    significant_digits = "btrim(regexp_replace(_text, '[eE].*|[^0-9]', ''), '0')"
    rounded = "try_cast(try_cast(_text AS DECIMAL(38, 0)) AS BIGINT)"
    decimal_expr = f"""CASE WHEN _text NOT RLIKE r'{_DECIMAL}' THEN NULL
                       WHEN {significant_digits} = '' THEN 0
                       WHEN _text RLIKE r'{_HUGE_EXPONENT}' THEN NULL
                       WHEN {significant_digits} = btrim(STRING({rounded}), '-0') THEN {rounded} END"""
    return f"IF({text} NOT RLIKE r'{_INTEGER}', {let('_text', text, decimal_expr)}, try_cast({text} AS BIGINT))"


def parse_strict_integer(text: Sql) -> Sql:
    """Parse optionally signed digits as a BIGINT. Return null for any other input or on 64-bit overflow."""
    return f"IF({text} RLIKE r'{_INTEGER}', try_cast({text} AS BIGINT), NULL)"


def wall_clock(text: Sql, fallback_format: str | None = None) -> Sql:
    """Parse an ISO 8601 string as a TIMESTAMP_NTZ in the source's local time, or return null if invalid.

    The UTC offset and fractional seconds are dropped, so ``23:30:00.9-03:00`` stays 23:30:00 on
    the same day in every session time zone. ``fallback_format`` is a Spark datetime pattern to try on
    values that are not ISO 8601; it is also limited to years 0001 to 9999.
    """
    iso_expr = f"IF({text} RLIKE r'{_ISO_TIME}', try_cast(left({text}, 19) AS TIMESTAMP_NTZ), NULL)"
    if fallback_format is None:
        return iso_expr
    sql_args = f"{text}, {sql_string(fallback_format)}"
    is_valid = f"year(try_to_timestamp({sql_args})) BETWEEN 1 AND 9999 AND {text} NOT RLIKE r'{_SIGNED_YEAR}'"
    return f"coalesce({iso_expr}, IF({is_valid}, to_timestamp_ntz({sql_args}), NULL))"


def format_plain_decimal(number: Sql) -> Sql:
    """Format a DOUBLE as its shortest string without an exponent (``4``, ``4.5``), or null if it is not finite."""
    full_precision_format = "'0.' || repeat('#', 340)"
    without_negative_zero = f"{number} + 0"
    return f"IF(abs({number}) < DOUBLE('inf'), format_number({without_negative_zero}, {full_precision_format}), NULL)"
