"""Normalization of names and identifiers."""

import string
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    conv,
    lit,
    lpad,
    regexp_extract_all,
    regexp_replace,
    transform,
    translate,
    trim,
)

from fieldtally.functions.columns import ColumnOrName, as_column, is_true

ID_PREFIXES = {"invoice_id": "INV", "intervention_id": "INT", "subcontractor_id": "SUB"}


def is_well_formed(id_column: str) -> Column:
    """Check whether an ID is exactly its column's prefix followed by ASCII digits. Never returns null."""
    return is_true(col(id_column).rlike(rf"\A{ID_PREFIXES[id_column]}[0-9]+\z"))


def normalize_id(raw_id: ColumnOrName) -> Column:
    """Trim surrounding spaces from an ID and uppercase only its ASCII letters."""
    return translate(trim(raw_id), string.ascii_lowercase, string.ascii_uppercase)


@cache
def _build_accent_map() -> dict[str, str]:
    """Map each character whose NFD form starts with an ASCII letter to that letter in lowercase."""
    characters = map(chr, range(0x10000))
    base_chars = {
        char: unicodedata.normalize("NFD", char).lower()[0] for char in characters
    }
    return {
        char: base
        for char, base in base_chars.items()
        if base in string.ascii_lowercase
    }


def normalize_name(name: ColumnOrName) -> Column:
    """Normalize a name to a-z and 0-9, removing differences in case, accents, Unicode form and punctuation."""
    accent_map = _build_accent_map()
    ascii_folded = translate(name, "".join(accent_map), "".join(accent_map.values()))
    return regexp_replace(ascii_folded, "[^a-z0-9]+", "")


def encode_as_digits(text: ColumnOrName) -> Column:
    """Encode a string as three decimal digits per UTF-8 byte, so distinct strings never collide."""
    hex_bytes = regexp_extract_all(F.hex(as_column(text)), lit(".."), 0)
    return array_join(
        transform(hex_bytes, lambda hex_byte: lpad(conv(hex_byte, 16, 10), 3, "0")), ""
    )
