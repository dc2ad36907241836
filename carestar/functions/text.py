"""Text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def norm_text(c) -> Column:
    """Surrounding white space trimmed and lower-cased, so 'Finished' and ' finished ' agree."""
    return F.lower(F.btrim(F.col(c) if isinstance(c, str) else c, F.lit(" \t\n\r\f\v")))


def full_name(first, last) -> Column:
    """First name, one space, last name, with a missing part read as empty text.

    Without any person both parts are NULL and the result is a single space,
    the way a string concatenation that treats NULL as empty behaves.
    """
    f = F.col(first) if isinstance(first, str) else first
    l_ = F.col(last) if isinstance(last, str) else last
    return F.concat_ws("", f, F.lit(" "), l_)
