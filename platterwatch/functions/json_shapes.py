"""Regular expressions for validating the structure of JSON arrays.

Spark's JSON functions are lenient: they coerce numbers to strings and ignore trailing text.
Validating the structure first catches malformed messages that would otherwise parse. Quantifiers are
possessive, so matching takes linear time and constant stack space regardless of message length.
"""

_SPACE = r"[ \t\n\r]*+"

STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
INTEGER = r"-?(?:0|[1-9]\d*+)"
NUMBER = INTEGER + r"(?:\.\d++)?+(?:[eE][+-]?\d++)?+"


def tuple_pattern(*elements: str) -> str:
    """Build a regex for a fixed-length JSON array that matches ``elements`` in order."""
    return (
        rf"{_SPACE}\["
        + ",".join(f"{_SPACE}(?:{element}){_SPACE}" for element in elements)
        + rf"\]{_SPACE}"
    )


def list_pattern(element: str) -> str:
    """Build a regex for a JSON array of zero or more items matching ``element``."""
    item_pattern = rf"(?:{element}){_SPACE}(?:,{_SPACE}(?!\])|(?=\]))"
    return rf"{_SPACE}\[{_SPACE}(?:{item_pattern})*+\]{_SPACE}"
