"""Shared fragments of the DuckDB statements that state the expected results of the jobs."""

# Leading or trailing Unicode white space (the White_Space property) in RE2 syntax.
EDGE_SPACE_RE2 = r"^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$"


def trimmed(col: str) -> str:
    return f"regexp_replace({col}, '{EDGE_SPACE_RE2}', '', 'g')"


def currency(col: str) -> str:
    """Normalized currency: trimmed, three ASCII letters, upper-cased; else null."""
    t = trimmed(col)
    return f"(CASE WHEN regexp_full_match({t}, '[A-Za-z]{{3}}') THEN upper({t}) END)"
