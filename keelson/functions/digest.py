"""SHA-256 digests and HMAC-SHA-256 tags as Spark expressions.

HMAC is two nested ``sha2`` calls: ``H((K ^ opad) || H((K ^ ipad) || m))``. The padded keys are
computed once on the driver; they are key-equivalent, so pass real keys from a secret store.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.functions.text import col_of, compose_unicode

BLOCK = 64


def sha256_hex(c: str | Column) -> Column:
    """Lowercase hex SHA-256 of the bytes (strings are hashed as UTF-8)."""
    return F.sha2(col_of(c), 256)


def _pads(key: bytes) -> tuple[bytes, bytes]:
    if len(key) > BLOCK:
        key = hashlib.sha256(key).digest()
    key = key.ljust(BLOCK, b"\0")
    return bytes(b ^ 0x36 for b in key), bytes(b ^ 0x5C for b in key)


def hmac_sha256_hex(message: str | Column, key: bytes) -> Column:
    """Lowercase hex HMAC-SHA-256 of ``message`` (binary, or a string taken as UTF-8)."""
    ipad, opad = _pads(key)
    msg = col_of(message).cast("binary")
    inner = F.unhex(F.sha2(F.concat(F.lit(ipad), msg), 256))
    return F.sha2(F.concat(F.lit(opad), inner), 256)


def truncate_hex(hex_digest: Column, bits: int) -> Column:
    """Leftmost ``bits`` of a hex digest (a multiple of 4 up to 256)."""
    if bits % 4 or not 4 <= bits <= 256:
        raise ValueError("bits must be a multiple of 4 between 4 and 256")
    return F.substring(hex_digest, 1, bits // 4)


def hex_bit_distance(a: Column, b: Column) -> Column:
    """Number of differing bits between two 64-digit hex digests, in eight 32-bit words."""
    total = F.lit(0)
    for i in range(8):
        wa = F.conv(F.substring(a, 8 * i + 1, 8), 16, 10).cast("bigint")
        wb = F.conv(F.substring(b, 8 * i + 1, 8), 16, 10).cast("bigint")
        total = total + F.bit_count(wa.bitwiseXOR(wb))
    return total.cast("int")


def _canonical_text(field: T.StructField) -> Column:
    value, kind = F.col(f"`{field.name}`"), field.dataType
    if isinstance(kind, T.StringType):
        return compose_unicode(F.regexp_replace(value, "\r\n?", "\n"))
    if isinstance(kind, T.TimestampType):
        return F.date_format(value, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
    if isinstance(kind, (T.IntegralType, T.DecimalType, T.DateType, T.BooleanType)):
        return value.cast("string")
    raise TypeError(f"column {field.name} of type {kind.simpleString()} has no canonical text")


def record_text(schema: T.StructType, table: str, version: str = "record-v1") -> Column:
    """A whole row as text that does not depend on file format, line ends or Unicode form.

    It has ``version:table`` and a line per column in schema order: its name, then ``null`` or the
    value's length in bytes and the value. Lengths keep different rows from giving the same text. The
    session's time zone must be UTC, as :func:`keelson.sources.read_table` sets it.
    """
    lines = [F.lit(f"{version}:{table}\n")]
    for field in schema:
        text = _canonical_text(field)
        value = F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)
        lines.append(F.concat(F.lit(f"{field.name}:"), F.coalesce(value, F.lit("null")), F.lit("\n")))
    return F.concat(*lines)


def record_digest(schema: T.StructType, table: str, version: str = "record-v1") -> Column:
    """Tagged SHA-256 of a row's :func:`record_text`."""
    return F.concat(F.lit("sha256:"), sha256_hex(record_text(schema, table, version)))
