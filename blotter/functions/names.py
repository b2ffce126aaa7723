"""Quoting for column names that contain spaces, dots or backticks."""


def quote_identifier(name: str) -> str:
    """Quote a name with backticks so that both ``col`` and SQL treat it as a literal identifier."""
    return "`" + name.replace("`", "``") + "`"
