"""Pseudonymisation and reversible encryption of personal columns, all JVM-native.

Encryption is AES in GCM mode with a caller-supplied key of 16, 24 or 32 bytes. A key
given as a literal is visible in query plans and logs, so pass it from a secret store
at run time and do not print plans of these jobs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_KEY_SIZES = (16, 24, 32)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _key_literal(key: bytes) -> Column:
    if not isinstance(key, (bytes, bytearray)) or len(key) not in _KEY_SIZES:
        raise ValueError("key must be 16, 24 or 32 bytes")
    return F.lit(bytes(key))


def sha256_hex(value: str | Column) -> Column:
    """SHA-256 of the UTF-8 bytes as 64 lower-case hex digits; NULL stays NULL."""
    return F.sha2(_col(value), 256)


def encrypt_token(value: str | Column, key: bytes) -> Column:
    """Base64 text of the value encrypted with AES-GCM (random nonce); NULL stays NULL."""
    return F.base64(F.aes_encrypt(_col(value), _key_literal(key), F.lit("GCM")))


def decrypt_token(token: str | Column, key: bytes) -> Column:
    """Inverse of :func:`encrypt_token`; a token that fails to decode or decrypt gives NULL."""
    raw = F.try_to_binary(_col(token), F.lit("base64"))
    return F.try_aes_decrypt(raw, _key_literal(key), F.lit("GCM")).cast("string")
