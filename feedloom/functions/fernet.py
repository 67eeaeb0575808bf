"""Fernet tokens as native Spark column expressions.

A Fernet token (public Fernet specification) is the URL-safe base64 text,
with padding, of::

    0x80 | 8-byte big-endian Unix seconds | 16-byte IV | AES-128-CBC ciphertext | HMAC-SHA256

The 32-byte key is itself URL-safe base64: its first 16 bytes sign, its last
16 bytes encrypt. Everything here runs inside the JVM (``aes_encrypt`` with a
random IV, ``sha2`` for the HMAC), so encryption stays in whole-stage codegen
and no Python worker sees a plaintext value.

The key enters the plan as a binary literal. Callers that print plans should
set ``spark.sql.redaction.string.regex`` (see :func:`redact_keys`).
"""

from __future__ import annotations

import base64
import math

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from feedloom.functions._cols import as_col

VERSION = b"\x80"
# Bytes of a token that are not ciphertext: version, time, IV and HMAC.
OVERHEAD = 1 + 8 + 16 + 32
# Hex literals of 32 or more digits are keys or HMAC pads.
KEY_REDACTION_REGEX = "(?i)(0x|X')[0-9A-F]{32,}"


class FernetKey:
    """A Fernet key split into its signing and encryption halves."""

    def __init__(self, key: str):
        raw = base64.urlsafe_b64decode(key.encode("ascii"))
        if len(raw) != 32:
            raise ValueError("a Fernet key is 32 bytes of URL-safe base64")
        self.signing = raw[:16]
        self.encryption = raw[16:]
        block = self.signing.ljust(64, b"\0")
        self.inner_pad = bytes(b ^ 0x36 for b in block)
        self.outer_pad = bytes(b ^ 0x5C for b in block)

    def hmac(self, message: Column) -> Column:
        """HMAC-SHA256 of a binary column under the signing key."""
        inner = F.unhex(F.sha2(F.concat(F.lit(self.inner_pad), message), 256))
        return F.unhex(F.sha2(F.concat(F.lit(self.outer_pad), inner), 256))


def _key(key: str | FernetKey) -> FernetKey:
    return key if isinstance(key, FernetKey) else FernetKey(key)


def _urlsafe_b64(binary: Column) -> Column:
    # base64 may wrap lines at 76 characters; tokens are one line. F.translate would look up every character.
    text = F.replace(F.base64(binary), F.lit("\r\n"))
    return F.replace(F.replace(text, F.lit("+"), F.lit("-")), F.lit("/"), F.lit("_"))


def token_header(at_seconds: Column | None = None) -> Column:
    """Version byte and 8-byte big-endian token time (the query's current time by default)."""
    seconds = at_seconds if at_seconds is not None else F.unix_seconds(F.current_timestamp())
    return F.concat(F.lit(VERSION), F.unhex(F.lpad(F.hex(seconds.cast("long")), 16, "0")))


def seal(c: str | Column, key: str | FernetKey) -> Column:
    """IV followed by the AES-128-CBC ciphertext of the text's UTF-8 bytes, with a random IV."""
    return F.aes_encrypt(F.encode(as_col(c), "UTF-8"), F.lit(_key(key).encryption), F.lit("CBC"), F.lit("PKCS"))


def token_from_sealed(header: Column, body: Column, key: str | FernetKey) -> Column:
    """The token text for a sealed body; ``body`` must be bound once (it appears twice)."""
    return _urlsafe_b64(F.concat(header, body, _key(key).hmac(F.concat(header, body))))


def fernet_encrypt(c: str | Column, key: str | FernetKey, at_seconds: Column | None = None) -> Column:
    """Encrypt the UTF-8 bytes of a text column into Fernet tokens.

    Null stays null; empty text gets a token. Each value gets a fresh random
    IV, so equal values give different tokens. ``at_seconds`` overrides the
    token time (a long column); by default it is the query's current time.
    """
    k = _key(key)
    c = as_col(c)
    header = token_header(at_seconds)
    # Bind the ciphertext once: it appears in the token and in its MAC, and a
    # second evaluation would draw a different IV.
    token = F.transform(F.array(seal(c, k)), lambda body: token_from_sealed(header, body, k))[0]
    return F.when(c.isNotNull(), token)


def fernet_decrypt(c: str | Column, key: str | FernetKey, strict: bool = True) -> Column:
    """Verify and decrypt Fernet tokens back to text; no expiry check.

    A token whose MAC, version or length is wrong is refused: with
    ``strict`` the query fails, otherwise the value is null. Null stays null.
    """
    # Decode once and reference the result once: every check and the
    # decryption read the same bytes, and nothing is evaluated twice.
    c = as_col(c)
    return F.when(c.isNotNull(), F.transform(F.array(token_bytes(c)), lambda raw: open_token(raw, key, strict))[0])


def token_bytes(token: str | Column) -> Column:
    """The bytes that a token's text stands for; null if it is not base64."""
    return F.try_to_binary(F.translate(as_col(token), "-_", "+/"), F.lit("base64"))


def open_token(raw: Column, key: str | FernetKey, strict: bool = True) -> Column:
    """Like :func:`fernet_decrypt` for decoded tokens; ``raw`` must be bound once (it appears several times)."""
    k = _key(key)
    size = F.octet_length(raw)
    signed = raw.substr(F.lit(1), size - F.lit(32))
    mac = raw.substr(size - F.lit(31), F.lit(32))
    sealed = raw.substr(F.lit(10), size - F.lit(41))
    valid = (
        raw.isNotNull()
        & (size >= F.lit(OVERHEAD + 16))
        & ((size - F.lit(OVERHEAD)) % 16 == 0)
        & (raw.substr(F.lit(1), F.lit(1)) == F.lit(VERSION))
        & (k.hmac(signed) == mac)
    )
    plain = F.decode(F.try_aes_decrypt(sealed, F.lit(k.encryption), F.lit("CBC"), F.lit("PKCS")), "UTF-8")
    refused = F.raise_error(F.lit("Fernet token refused: bad MAC, version or length")).cast("string")
    return F.when(F.coalesce(valid, F.lit(False)), plain).otherwise(None if not strict else refused)


def fernet_token_length(n_bytes: int) -> int:
    """Characters in a token for ``n_bytes`` of plaintext."""
    return 4 * math.ceil((OVERHEAD + 16 * (n_bytes // 16 + 1)) / 3)


def fernet_token_length_col(c: str | Column) -> Column:
    """Expected token length for each value of a text column."""
    n = F.octet_length(F.encode(as_col(c), "UTF-8"))
    return F.lit(4) * F.ceil((F.lit(OVERHEAD) + F.lit(16) * (F.floor(n / 16) + 1)) / 3)


def redact_keys(spark: SparkSession) -> None:
    """Hide key and pad literals from printed plans, unless redaction is already set."""
    if not spark.conf.get("spark.sql.redaction.string.regex", None):
        spark.conf.set("spark.sql.redaction.string.regex", KEY_REDACTION_REGEX)
