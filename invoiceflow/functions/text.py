"""Text rules: blanks, cleaned identifiers, joined parts and matching keys.

"Blank" means NULL, empty or spaces only. Spark's ``trim`` family removes
only the space character, which is exactly that rule.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_blank(c: Column) -> Column:
    return c.isNull() | (F.rtrim(c) == "")


def not_blank(c: Column) -> Column:
    return c.isNotNull() & (F.rtrim(c) != "")


def null_if_blank(c: Column) -> Column:
    return F.when(not_blank(c), c)


def strip_id(c: Column) -> Column:
    """Remove every space and hyphen (tax ids, bank accounts)."""
    return F.translate(c, " -", "")


def join_nonblank(*cols: Column, trim: bool = False) -> Column:
    """Join the non-blank parts with single spaces; NULL when none is left."""
    parts = [null_if_blank(F.trim(c) if trim else c) for c in cols]
    joined = F.concat_ws(" ", *parts)
    return F.when(joined != "", joined)


def match_key(c: Column) -> Column:
    """Equality key that ignores trailing spaces and case."""
    return F.lower(F.rtrim(c))


def contact_first_name(contact: Column) -> Column:
    """Text before the first space; NULL when there is no space or the contact is blank."""
    pos = F.instr(contact, " ")
    return F.when(not_blank(contact) & (pos > 0), F.substring_index(contact, " ", 1))


def contact_last_name(contact: Column) -> Column:
    """Text after the first space; NULL when there is no space or the contact is blank."""
    pos = F.instr(contact, " ")
    return F.when(not_blank(contact) & (pos > 0), contact.substr(pos + 1, F.length(contact)))
