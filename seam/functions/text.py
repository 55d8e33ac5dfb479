"""Column expressions for text cleaning and parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spellings of a missing value in the raw catalog text columns.
MISSING_SPELLINGS = ("", "-1")


def trim_spaces(col: Column | str) -> Column:
    """Trim outer U+0020 spaces only (tabs and other white space stay)."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(" "))


def strip_ws(c: Column | str) -> Column:
    """Trim outer white space (any Unicode white space)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def is_json_object(text: Column) -> Column:
    """Whether a text is one JSON object with at most white space around it.
    The parser stops behind the first value; inside a list it reads on."""
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")),
                         "array<map<string,string>>",
                         {"allowSingleQuotes": "false"})
    return F.coalesce((F.size(listed) == 1) & F.get(listed, 0).isNotNull(),
                      F.lit(False))


def null_if_missing(col: Column | str,
                    spellings: tuple[str, ...] = MISSING_SPELLINGS) -> Column:
    """Trim outer spaces, then turn every missing spelling into NULL."""
    c = trim_spaces(col)
    return F.when(c.isin(*spellings), F.lit(None)).otherwise(c)


def first_styles(style: Column | str, n: int = 2) -> list[Column]:
    """The first ``n`` elements of a comma-joined style list, each trimmed;
    a missing element is NULL."""
    c = F.col(style) if isinstance(style, str) else style
    parts = F.split(c, ",")
    return [F.trim(F.get(parts, i)) for i in range(n)]


def slot_field(kv: Column, key: str) -> Column:
    """Value of ``key`` in an array of (k, v) structs, trimmed, '' -> NULL."""
    v = F.trim(F.get(F.filter(kv, lambda e: e["k"] == F.lit(key)), 0)["v"])
    return F.when(v == "", F.lit(None)).otherwise(v)


def parse_slot_string(col: Column | str) -> Column:
    """Parse ``{style=a,b, texture=t, detail=d, category=c}`` into an array of
    (k, v) structs.

    The braces are dropped, the text is split only at ', ' followed by a key
    of letters and '=', and each piece splits at its first '='.  A style value
    that contains commas is therefore kept whole.
    """
    c = F.col(col) if isinstance(col, str) else col
    inner = F.regexp_replace(F.regexp_replace(c, r"^\{", ""), r"\}$", "")
    pieces = F.split(inner, r", (?=[A-Za-z]+=)")
    return F.transform(
        pieces,
        lambda p: F.struct(
            F.trim(F.substring_index(p, "=", 1)).alias("k"),
            F.when(F.instr(p, "=") > 0,
                   F.substr(p, F.instr(p, "=") + 1)).alias("v")))
