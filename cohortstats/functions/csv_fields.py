"""Strict parsing of individual CSV lines and their fields.

Spark's CSV reader tolerates stray quotes and requires the same header in every file.
Hand-edited files need each line validated independently and malformed quoting reported.
"""

from cohortstats.functions.sql import literal

# Patterns for a CSV field (RFC 4180) and its value types. Possessive quantifiers prevent
# backtracking, which keeps matching linear and avoids stack overflows on long lines.
FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
WHOLE_NUMBER = r"[+-]?[0-9]++"
DECIMAL_NUMBER = r"[+-]?[0-9]++(?:\.[0-9]++)?"
BOOLEAN = r"(?i:true|false)"
ISO_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
MISSING = r"(?i:|NA|N/A|null)"

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def matches_fully(text: str, pattern: str) -> str:
    """Return true if the entire string matches the regular expression."""
    anchored_pattern = rf"\A(?:{pattern})\z"
    return f"({text} RLIKE {literal(anchored_pattern)})"


def strip_byte_order_mark(line: str) -> str:
    """Remove one leading byte order mark (BOM) from the line, if present."""
    return f"if(startswith({line}, {literal(BYTE_ORDER_MARK)}), substring({line}, 2), {line})"


def split_fields(line: str) -> str:
    """Split a line into an array of unquoted fields, or return null if quoting is malformed."""
    has_valid_quoting = matches_fully(line, f"{FIELD}(?:,{FIELD})*+")
    raw_fields = f"regexp_extract_all(concat({line}, ','), {literal(f'({FIELD}),')}, 1)"
    unquoted = """replace(substring(piece, 2, length(piece) - 2), '""', '"')"""
    return f"""
        CASE WHEN NOT contains({line}, '"') THEN split({line}, ',')
             WHEN {has_valid_quoting}
             THEN transform({raw_fields}, piece -> if(startswith(piece, '"'), {unquoted}, piece))
        END
    """


def normalize_field(field: str) -> str:
    """Trim spaces from the field and convert "", "NA", "N/A" and "null" to null."""
    trimmed = f"trim({field})"
    return f"if(octet_length({trimmed}) <= 4 AND {matches_fully(trimmed, MISSING)}, NULL, {trimmed})"


def is_valid_for_type(value: str, data_type: str) -> str:
    """Return true if the string strictly matches the format and range of ``data_type``."""
    integer_check_prefix = (
        f"{matches_fully(value, WHOLE_NUMBER)} AND try_cast({value} AS bigint)"
    )
    checks = {
        # Use a range check because failed casts are slow and IDs often exceed 32 bits.
        "int": f"coalesce({integer_check_prefix} BETWEEN {-(2**31)} AND {2**31 - 1}, false)",
        "bigint": f"({integer_check_prefix} IS NOT NULL)",
        "double": matches_fully(value, DECIMAL_NUMBER),
        "boolean": matches_fully(value, BOOLEAN),
        "date": f"({matches_fully(value, ISO_DATE)} AND try_cast({value} AS date) IS NOT NULL)",
        "string": "true",
    }
    if data_type not in checks:
        raise ValueError(
            f"fields can be read as {', '.join(checks)}, but not as {data_type}"
        )
    return checks[data_type]
