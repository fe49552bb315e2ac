"""Comma-separated id lists of the action log."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def id_tokens(col: str | Column) -> Column:
    """The non-empty tokens of a comma-separated list or of an array, in order, repeats kept.

    Tokens are exact text (not trimmed). A null list stays null, so an empty
    list ``''`` gives an empty array while a missing list gives null.
    """
    c = F.col(col) if isinstance(col, str) else col
    # concat_ws leaves text as it is and joins the elements of an array.
    return F.when(c.isNotNull(), F.filter(F.split(F.concat_ws(",", c), ",", -1), lambda t: t != F.lit("")))


def has_empty_token(col: str | Column) -> Column:
    """True when a non-null list holds an empty token (``''``, ``'1,,2'``, ``'1,'``)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & F.array_contains(F.split(c, ",", -1), F.lit(""))


def is_click(click_category_id: str | Column = "click_category_id") -> Column:
    """A click row: the clicked category id is neither null nor -1."""
    c = F.col(click_category_id) if isinstance(click_category_id, str) else click_category_id
    return c.isNotNull() & (c != F.lit(-1))
