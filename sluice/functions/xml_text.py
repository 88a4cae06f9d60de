"""Characters that XML can't hold, written as text and read back.

XML 1.0 has no way to write most control characters, U+FFFE and U+FFFF. They are
written as ``_xHHHH_`` with their code in hexadecimal digits, as spreadsheet
files do. Where a text itself holds something that would be read as such a code,
its underscore is written as ``_x005F_``. All other text is written as it is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BARRED = r"\x00-\x08\x0B\x0C\x0E-\x1F\uFFFE\uFFFF"
CODE = "_x[0-9A-F]{4}_"
LOOKS_CODED = f"_(?=x[0-9A-F]{{4}}[_{BARRED}])"  # a barred character becomes a code, which starts with an underscore


def _each_piece(text: Column, pattern: str, starts: str, change) -> Column:
    """``text`` cut into matches of ``pattern``, those that begin with ``starts`` changed."""
    pieces = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return F.array_join(F.transform(pieces, lambda p: F.when(p.rlike(rf"\A{starts}"), change(p)).otherwise(p)), "")


def encode_xml_text(text: Column) -> Column:
    """``text`` without characters that XML can't hold."""
    coded = _each_piece(F.regexp_replace(text, LOOKS_CODED, "_x005F_"), f"[^{BARRED}]+|[{BARRED}]", f"[{BARRED}]",
                        lambda c: F.concat(F.lit("_x"), F.hex(F.encode(c, "UTF-16BE")), F.lit("_")))
    return F.when(text.rlike(f"[{BARRED}]|{LOOKS_CODED}"), coded).otherwise(text)


def decode_xml_text(text: Column) -> Column:
    """The text that ``encode_xml_text`` was given."""
    plain = _each_piece(text, f"{CODE}|[^_]+|_", CODE, lambda c: F.decode(F.unhex(F.substr(c, F.lit(3), F.lit(4))), "UTF-16BE"))
    return F.when(text.rlike(CODE), plain).otherwise(text)
