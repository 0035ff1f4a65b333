"""Deterministic ids and keyed tokens, computed JVM-side."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fact_id(prefix: str, natural_id: Column, source_position: Column) -> Column:
    """Replay-safe fact id: hex SHA-256 of ``prefix:natural_id:source_position``.

    The same change event always gets the same id, so a redelivered message
    overwrites its own row, while a new log position adds a row.
    """
    return F.sha2(F.concat_ws(":", F.lit(prefix), natural_id, source_position), 256)


def hmac_sha256_hex(key: str, message: Column) -> Column:
    """Lower-case hex HMAC-SHA256 (RFC 2104) of a UTF-8 text column under a fixed key.

    Built from two ``sha2`` calls so that it stays inside whole-stage codegen: the
    key pads are constants computed once on the driver.
    """
    import hashlib

    block = 64
    k = key.encode("utf-8")
    if len(k) > block:
        k = hashlib.sha256(k).digest()
    k = k.ljust(block, b"\x00")
    ipad = bytes(b ^ 0x36 for b in k)
    opad = bytes(b ^ 0x5C for b in k)
    inner = F.unhex(F.sha2(F.concat(F.unhex(F.lit(ipad.hex())), F.encode(message, "UTF-8")), 256))
    return F.sha2(F.concat(F.unhex(F.lit(opad.hex())), inner), 256)
