"""Helpers for safely quoting Spark SQL literals and identifiers."""


def sql_string(value: str) -> str:
    """Quote ``value`` as a Spark SQL string literal. Dollar signs are escaped to prevent variable substitution."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def quote_identifier(*parts: str) -> str:
    """Return a backtick-quoted, dot-separated Spark SQL identifier."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)
