"""Column builders for text cleansing and key matching.

All rules are built-in Spark expressions, so they run inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_AVAILABLE = "n/a"

#: Marital status codes of the CRM customer extract.
MARITAL_STATUS_CODES = {"S": "Single", "M": "Married"}
#: Gender codes of the CRM customer extract.
GENDER_CODES = {"F": "Female", "M": "Male"}
#: Product line codes of the CRM product extract.
PRODUCT_LINE_CODES = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
#: Spellings of ERP gender, each list mapping to one label.
GENDER_SYNONYMS = {"Female": ["F", "FEMALE"], "Male": ["M", "MALE"]}
#: Country codes the ERP location extract abbreviates; other values pass through trimmed.
COUNTRY_ALIASES = {"Germany": ["DE"], "United States": ["US", "USA"]}


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Remove leading and trailing space characters (U+0020 only; tabs stay)."""
    return F.trim(col(c))


def text_key(c: str | Column) -> Column:
    """Key used to match text keys: upper-cased, trailing spaces removed, so 'ab ' matches 'AB'."""
    return F.upper(F.rtrim(col(c)))


def decode_codes(c: str | Column, mapping: Mapping[str, str], default: str = NOT_AVAILABLE) -> Column:
    """Closed code list matched after trimming spaces and upper-casing; anything else, NULL too, is ``default``."""
    code = F.upper(trim_spaces(c))
    out = None
    for key, label in mapping.items():
        out = F.when(code == key, F.lit(label)) if out is None else out.when(code == key, F.lit(label))
    return out.otherwise(F.lit(default))


def decode_synonyms(
    c: str | Column, groups: Mapping[str, Sequence[str]], default: str = NOT_AVAILABLE
) -> Column:
    """Like :func:`decode_codes` with several spellings per label."""
    code = F.upper(trim_spaces(c))
    out = None
    for label, spellings in groups.items():
        cond = code.isin(list(spellings))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(default))


def normalize_values(
    c: str | Column, aliases: Mapping[str, Sequence[str]], blank: str = NOT_AVAILABLE
) -> Column:
    """Open value list: aliases (compared ignoring case) map to a label, blank or NULL to ``blank``,
    anything else passes through with its spaces trimmed and its own case."""
    trimmed = trim_spaces(c)
    upper = F.upper(trimmed)
    out = None
    for label, spellings in aliases.items():
        cond = upper.isin([s.upper() for s in spellings])
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.when(trimmed.isNull() | (trimmed == ""), F.lit(blank)).otherwise(trimmed)


def key_part(c: str | Column, start: int, length: int | None = None) -> Column:
    """1-based substring of a composite key; empty when the key is shorter, NULL when it is NULL."""
    if length is None:
        return F.substr(col(c), F.lit(start))
    return F.substr(col(c), F.lit(start), F.lit(length))


def category_id_of(c: str | Column) -> Column:
    """Category id of a product key: characters 1-5 with each '-' made '_'."""
    return F.replace(key_part(c, 1, 5), F.lit("-"), F.lit("_"))


def product_number_of(c: str | Column) -> Column:
    """Product number of a product key: characters 7 onward."""
    return key_part(c, 7)


def strip_key_prefix(c: str | Column, prefix: str) -> Column:
    """Remove one leading ``prefix``, matched in any letter case; other keys are unchanged."""
    c = col(c)
    return F.when(F.upper(c).startswith(prefix.upper()), F.substr(c, F.lit(len(prefix) + 1))).otherwise(c)


def strip_key_separators(c: str | Column, chars: str = "-") -> Column:
    """Remove every occurrence of each character of ``chars``."""
    return F.translate(col(c), chars, "")


def untrimmed(c: str | Column) -> Column:
    """True when a value has a leading or trailing space; NULL never counts."""
    c = col(c)
    return c.isNotNull() & (c != trim_spaces(c))


def over_width(c: str | Column, width: int) -> Column:
    """True when a non-NULL value is longer than ``width`` code points."""
    c = col(c)
    return c.isNotNull() & (F.length(c) > width)
