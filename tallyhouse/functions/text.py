"""Parsing and normalisation of text input from the shop's forms."""

from string import ascii_lowercase, ascii_uppercase


def ascii_lower(sql: str) -> str:
    """Lowercase ASCII letters only, so the result is locale-independent."""
    return f"translate({sql}, '{ascii_uppercase}', '{ascii_lowercase}')"


def match_key(sql: str) -> str:
    """Normalise user input for matching by trimming spaces and lowercasing ASCII letters."""
    return ascii_lower(f"trim({sql})")


def strict_date(sql: str) -> str:
    """Parse a strict YYYY-MM-DD date (year 1 or later), returning null for invalid input."""
    text = f"CAST({sql} AS STRING)"
    well_formed = (
        f"length({text}) = 10 AND {text} RLIKE '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}'"
    )
    return f"if({well_formed} AND {text} >= '0001', try_cast({text} AS DATE), NULL)"


def strict_flag(sql: str) -> str:
    """Parse 1 as true, 0 as false and anything else as null."""
    return f"CASE CAST({sql} AS INT) WHEN 1 THEN TRUE WHEN 0 THEN FALSE END"
