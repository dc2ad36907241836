"""Identifier expressions."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F


def lower_id(c) -> Column:
    """UUID text compared case-insensitively: ids are lower-cased on entry."""
    return F.lower(F.col(c) if isinstance(c, str) else c)


def content_uuid(*cols: str) -> Column:
    """A repeatable UUID-shaped id drawn from a row's values.

    The values are serialised as JSON (names included, so a NULL in one column
    cannot be confused with a shifted value in another; timestamps to the microsecond), hashed with SHA-256,
    and the first 128 bits are printed in 8-4-4-4-12 form.  Equal rows give equal
    ids whatever the order or partitioning; different rows collide only with
    negligible probability.
    """
    exact = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    values = F.to_json(F.struct(*[F.col(c) for c in cols]), {"timestampNTZFormat": exact, "timestampFormat": exact + "XXX"})
    digest = F.sha2(values, 256)
    parts = [F.substring(digest, start, length) for start, length in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat_ws("-", *parts)


def keyed_code(value, secret: str) -> Column:
    """HMAC-SHA-256 of a text under ``secret``, in hex.

    Query plans show what the secret can be read from, so guard event logs like the secret itself.
    """
    key = secret.encode()
    padded = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    masked = lambda mask: F.lit(bytes(b ^ mask for b in padded))
    text = (F.col(value) if isinstance(value, str) else value).cast("binary")
    return F.sha2(F.concat(masked(0x5C), F.unhex(F.sha2(F.concat(masked(0x36), text), 256))), 256)
