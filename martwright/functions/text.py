"""Text expressions."""

from __future__ import annotations

import json
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

# A character reference with what ends it, or text without one.
_PIECES = r"&#[0-9]{1,8};?|&#[xX][0-9a-fA-F]{1,7};?|&[a-zA-Z][a-zA-Z0-9]*+;?|[^&]++|&"

# Names that are references without a semicolon too, whatever follows; the longest one counts.
_OPEN_NAMES = "^&(" + "|".join(sorted((name for name in html5 if not name.endswith(";")), key=len, reverse=True)) + ")"


def html_unescape(text: Column) -> Column:
    """Decode the character references of an HTML attribute value, such as ``&amp;`` and ``&#39;``.

    All names of HTML 5 are known, also those that may lack the semicolon.
    Values without an ampersand are passed through untouched.
    """
    names = F.from_json(F.lit(json.dumps(html5)), "map<string,string>")

    def decoded(piece: Column) -> Column:
        digits = F.regexp_extract(piece, "^&#[xX]?([0-9a-fA-F]+)", 1)
        hexadecimal = F.lower(F.substring(piece, 3, 1)) == "x"
        code = F.conv(digits, 16, 10).cast("long")
        code = F.when(hexadecimal, code).otherwise(digits.try_cast("long"))
        valid = code.between(1, 0xD7FF) | code.between(0xE000, 0x10FFFF)
        character = F.decode(F.unhex(F.lpad(F.hex(F.when(valid, code).otherwise(0xFFFD)), 8, "0")), "UTF-32")
        start = F.regexp_extract(piece, _OPEN_NAMES, 1)
        opened = F.concat(F.try_element_at(names, start), F.substring(piece, F.length(start) + 2, F.length(piece)))
        named = F.coalesce(F.try_element_at(names, F.substring(piece, F.lit(2), F.length(piece))), opened, piece)
        return F.when(piece.startswith("&#") & (digits != ""), character).when(piece.startswith("&"), named).otherwise(piece)

    pieces = F.regexp_extract_all(text, F.lit(_PIECES), F.lit(0))
    return F.when(text.contains("&"), F.array_join(F.transform(pieces, decoded), "")).otherwise(text)
