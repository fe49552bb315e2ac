"""Parsing of raw ad-topic lines ``<epoch ms> <area> <city> <user id> <ad id>``.

A line splits at every single space, so a doubled space gives an empty field
and shifts the later ones. At least five fields are needed; later fields are
ignored. The first field must be an optionally signed decimal integer within
the range of timestamps.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

TOO_FEW_FIELDS = "too_few_fields"
BAD_TIME = "bad_time"
# Timestamps count microseconds in 64 bits.
MAX_EPOCH_MS = (2**63 - 1) // 1000


def line_fields(line: str | Column = "line") -> Column:
    c = F.col(line) if isinstance(line, str) else line
    return F.split(c, " ", -1)


def epoch_ms_field(fields: Column) -> Column:
    """The first field as a long, or null when it is not a signed decimal integer that a timestamp can hold."""
    first = F.get(fields, 0)
    ms = first.try_cast("long")
    return F.when(first.rlike(r"\A[+-]?[0-9]+\z") & ms.between(-MAX_EPOCH_MS, MAX_EPOCH_MS), ms)


def parse_failure(fields: Column) -> Column:
    """Why a line cannot be parsed, or null when it can."""
    return (F.when(F.size(fields) < 5, F.lit(TOO_FEW_FIELDS))
            .when(epoch_ms_field(fields).isNull(), F.lit(BAD_TIME)))
