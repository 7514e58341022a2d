"""Expressions for parsing numbers, dates and CSV fields from raw feed text."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import expr

_SPACE = r"\p{IsWhite_Space}"
_DIGITS = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_PLAIN_NUMBER_PATTERN = r"\A[-.0-9]++\z"
_NUMBER_PATTERN = rf"\A{_SPACE}*+{_DIGITS}(?:[eE][+-]?[0-9]++)?{_SPACE}*+\z"
# Spark's cast only supports exponents of a few digits. Longer ones underflow to zero or overflow every type.
_CASTABLE_NUMBER_PATTERN = (
    rf"\A{_SPACE}*+({_DIGITS}(?:[eE][+-]?0*[0-9]{{1,5}})?){_SPACE}*+\z"
)
_ZERO_OR_UNDERFLOW_PATTERN = rf"\A{_SPACE}*+(?={_DIGITS}[eE])(?:[-+.0]++.[+-]?[0-9]++|[^eE]++.-0*+[0-9]{{6,}}){_SPACE}*+\z"
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Possessive quantifiers keep the regex engine from recursing on long fields.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_CSV_FIELD_PATTERN = rf'\G,("{_QUOTED_CONTENT_PATTERN}(?:"[^,]*+)?|[^,]*+)'
_UNCLOSED_QUOTE_PATTERN = (
    rf'\A(?:(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^,]*+,)*+"{_QUOTED_CONTENT_PATTERN}\z'
)


def strip_sql(text: str) -> str:
    """Return SQL that strips leading and trailing Unicode whitespace; ``trim`` only removes spaces."""
    return rf"regexp_replace({text}, r'\A{_SPACE}++|(?<!{_SPACE}){_SPACE}++\z', '')"


def lower_sql(text: str) -> str:
    """Return SQL that lowercases the text. ASCII bypasses ``lower``, whose Unicode tables take seconds to load."""
    ascii_lowered = f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"
    return f"if(octet_length({text}) = length({text}), {ascii_lowered}, lower({text}))"


def is_numeric_sql(text: str) -> str:
    """Return a SQL predicate for numeric strings: ASCII digits with an optional sign, decimal point and exponent."""
    return f"{text} RLIKE r'{_NUMBER_PATTERN}'"


def parse_number_sql(text: str, data_type: str) -> str:
    """Return SQL that parses a number as ``data_type``, rounding half away from zero; null if invalid or on overflow.

    Plain numbers are cast directly. Other values are stripped and validated first, because the cast
    accepts non-ASCII digits and fails on extreme exponents.
    """
    sanitized = f"""CASE WHEN {text} RLIKE r'{_PLAIN_NUMBER_PATTERN}' THEN {text}
                       WHEN {text} RLIKE r'{_ZERO_OR_UNDERFLOW_PATTERN}' THEN '0'
                       ELSE regexp_extract({text}, r'{_CASTABLE_NUMBER_PATTERN}', 1) END"""
    if data_type.startswith("decimal"):
        return f"try_cast({sanitized} AS {data_type})"
    # Fast path: most integers in the feed are a single digit, which needs neither a regex nor a decimal cast.
    return f"""if(octet_length({text}) = 1 AND {text} >= '0' AND {text} <= '9', ascii({text}) - ascii('0'),
                  try_cast(try_cast({sanitized} AS DECIMAL(19, 0)) AS {data_type}))"""


def parse_number(text: str, data_type: str) -> Column:
    """Return the ``parse_number_sql`` expression as a column."""
    return expr(parse_number_sql(text, data_type))


def parse_iso_date(text: str) -> Column:
    """Parse a date in strict yyyy-MM-dd format, returning null if it is invalid."""
    return expr(
        f"if({text} RLIKE r'{_ISO_DATE_PATTERN}', try_cast({text} AS DATE), NULL)"
    )


def text_lines(body: str) -> Column:
    """Split file contents into non-empty lines, handling a leading byte-order mark and LF or CRLF line endings."""
    return expr(
        rf"array_remove(split(replace(trim(LEADING '\U0000FEFF' FROM {body}), '\r\n', '\n'), '\n'), '')"
    )


def csv_fields(line: str) -> Column:
    """Split a CSV line into any number of unquoted fields; ``from_csv`` requires a fixed field count."""
    fields = f"regexp_extract_all(',' || {line}, r'{_CSV_FIELD_PATTERN}', 1)"
    unquoted = rf"""replace(regexp_replace(field, r'\A"({_QUOTED_CONTENT_PATTERN})"', '$1'), '""', '"')"""
    return expr(f"""if(contains({line}, '"'),
               transform({fields}, field -> if(startswith(field, '"'), {unquoted}, field)),
               split({line}, ','))""")


def has_open_quote(line: str) -> Column:
    """Check whether a CSV line ends inside a quoted field."""
    return expr(
        f"""contains({line}, '"') AND {line} RLIKE r'{_UNCLOSED_QUOTE_PATTERN}'"""
    )
