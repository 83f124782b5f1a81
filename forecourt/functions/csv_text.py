"""Strict CSV splitting and quoting as column expressions.

Spark's CSV reader binds columns by position, repairs malformed quoting and doesn't number
records. The loader needs binding by name, strict quoting and record numbers, so it splits the
text itself. The patterns never backtrack: matching takes linear time and cannot overflow the
stack, regardless of field length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\ufeff"

# Match up to an LF or CRLF outside quotes. An unclosed quote consumes the rest of the input.
_RECORD_PATTERN = r'(?:[^"\r\n]+|"[^"]*"?|\r(?!\n))++'
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def split_records(text: str) -> Column:
    """Split a file's text into non-empty records, starting with the header."""
    body = f"if(startswith({text}, '{BYTE_ORDER_MARK}'), substring({text}, 2), {text})"
    return F.expr(f"regexp_extract_all({body}, r'{_RECORD_PATTERN}', 0)")


def split_fields(record: str) -> Column:
    """Split a record into fields, preserving quotes. Return null if the quoting is malformed."""
    return F.expr(rf"""CASE
            WHEN NOT contains({record}, '"') THEN split({record}, ',', -1)
            WHEN {record} RLIKE r'\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z'
                THEN regexp_extract_all({record} || ',', r'({_FIELD_PATTERN}),', 1)
        END""")


def _unquote_sql(field: str) -> str:
    inner = f"substring({field}, 2, length({field}) - 2)"
    return f"""if(startswith({field}, '"'), replace({inner}, '""', '"'), {field})"""


def unquote(field: str) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    return F.expr(_unquote_sql(field))


def unquote_all(fields: str) -> Column:
    """Apply `unquote` to each field in an array."""
    return F.expr(f"transform({fields}, field -> {_unquote_sql('field')})")


def quote(text: str) -> Column:
    """Format `text` as a CSV field, quoting it only when necessary."""
    quoted = f"""'"' || replace({text}, '"', '""') || '"'"""
    char_checks = (
        f"contains({text}, '{char}')" for char in ('"', ",", r"\r", r"\n", r"\t")
    )
    return F.expr(
        f"if({' OR '.join(char_checks)} OR {text} != trim({text}), {quoted}, {text})"
    )
