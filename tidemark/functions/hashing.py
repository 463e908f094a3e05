"""Hashes and surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column, functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

# Text form of times inside hashes: always six fractional digits, so that
# equal instants hash equally whatever their trailing zeros.
HASH_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def md5_hex(value: Column | str) -> Column:
    """Lower-case hex MD5 of the value's text; NULL stays NULL."""
    return F.md5(_col(value).cast("string"))


def hash_text(value: Column, data_type=None) -> Column:
    """Text of one hash input: times in ``HASH_TIME_FORMAT``, NULL as ''."""
    if isinstance(data_type, (TimestampType, TimestampNTZType)):
        text = F.date_format(value, HASH_TIME_FORMAT)
    elif isinstance(data_type, DateType):
        text = F.date_format(value, "yyyy-MM-dd")
    else:
        text = value.cast("string")
    return F.coalesce(text, F.lit(""))


def surrogate_key(*parts: Column | tuple[Column, object]) -> Column:
    """MD5 of the parts' text joined by '|', with NULL written as ''.

    A part may be a ``(column, data_type)`` pair so that times are written in
    the fixed hash format.
    """
    texts = []
    for part in parts:
        if isinstance(part, tuple):
            texts.append(hash_text(part[0], part[1]))
        else:
            texts.append(hash_text(part))
    return F.md5(F.concat_ws("|", *texts))
