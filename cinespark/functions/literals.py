"""Decoding of Python-literal text (records and lists written with repr) into Spark values.

The catalog stores records and lists as Python literals: single or double quotes,
``None`` for null, and ``\\xNN`` escapes. Spark's JSON reader accepts single quotes, so
two rewrites turn such text into JSON that ``from_json`` reads natively, keeping the
work inside generated JVM code instead of a Python UDF:

* ``None`` outside any quoted string becomes ``null``;
* a ``\\xNN`` escape becomes ``\\u00NN``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Everything from the previous match up to the next bare None, skipping quoted strings
# (possessive quantifiers keep the scan linear).
_BARE_NONE = r"""\G((?:'(?:[^'\\]|\\.)*+'|"(?:[^"\\]|\\.)*+"|[^'"N])*+)None"""
# A \xNN escape that is not itself preceded by an escaping backslash.
_HEX_ESCAPE = r"(?<!\\)((?:\\\\)*)\\x([0-9a-fA-F]{2})"

_JSON_OPTIONS = {"allowBackslashEscapingAnyCharacter": "true", "allowSingleQuotes": "true"}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def literal_to_json(c) -> Column:
    """Rewrite Python-literal text into JSON text that ``from_json`` accepts."""
    no_none = F.regexp_replace(_col(c), _BARE_NONE, "$1null")
    return F.regexp_replace(no_none, _HEX_ESCAPE, "$1\\\\u00$2")


def _whole_cell(c, schema: str) -> Column:
    """The cell's value if the whole cell is one literal; null if anything stands around it.

    The parser stops at the end of the first value, so the cell is parsed as the only item
    of a list.
    """
    items = F.from_json(F.concat(F.lit("["), literal_to_json(c), F.lit("]")), f"array<{schema}>", _JSON_OPTIONS)
    return F.when(F.size(items) == 1, F.get(items, F.lit(0)))


def genre_names(c) -> Column:
    """Names of a list of ``{'id', 'name'}`` records, in order, spaces turned into ``_``.

    Records without a name are passed over. Null, unreadable text, or a record instead of a
    list gives an empty list, so the row is kept.
    """
    text = F.trim(_col(c))
    names = F.transform(_whole_cell(text, "array<struct<name:string>>"), lambda r: F.translate(r["name"], " ", "_"))
    usable = text.startswith("[") & names.isNotNull()
    return F.when(usable, F.array_compact(names)).otherwise(F.array().cast("array<string>"))


def collection_name(c) -> Column:
    """The ``name`` of a ``{'id', 'name', ...}`` record, escapes decoded; null on any failure."""
    text = F.trim(_col(c))
    return F.when(text.startswith("{"), _whole_cell(text, "struct<name:string>")["name"])


def tagline_tokens(c) -> Column:
    """Tagline split at every single space with apostrophes turned into ``_``; null gives []."""
    tokens = F.split(F.translate(_col(c), "'", "_"), " ", -1)
    return F.coalesce(tokens, F.array().cast("array<string>"))


def parse_string_list(c) -> Column:
    """A list of strings stored as JSON or Python-literal text, as an array."""
    return F.from_json(literal_to_json(_col(c)), "array<string>", _JSON_OPTIONS)


def string_list_text(c) -> Column:
    """An array of strings as Python-literal text such as ``['Drama', 'War']``; null stays null."""
    def quoted(item):
        # The JSON form of a one-item array, without its brackets and quotes, is the escaped item.
        inner = F.to_json(F.array(item))
        inner = F.substring(inner, F.lit(3), F.length(inner) - 4)
        return F.concat(F.lit("'"), F.replace(inner, F.lit("'"), F.lit("\\'")), F.lit("'"))

    return F.concat(F.lit("["), F.array_join(F.transform(_col(c), quoted), ", "), F.lit("]"))
