"""Helpers for building nested Spark SQL expressions."""


def let(body: str, /, **bindings: str) -> str:
    """Build SQL that evaluates `body` with the given bindings. Later bindings may use earlier ones.

    Each binding is evaluated once. The optimizer would inline a plain alias at every reference,
    so it would be re-evaluated for each element of an array.
    """
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def sql_string_literal(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
