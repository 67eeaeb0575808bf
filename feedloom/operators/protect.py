"""Column protection: replace personal columns by Fernet tokens and back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.functions.fernet import FernetKey, fernet_decrypt, fernet_encrypt, seal, token_from_sealed, token_header

SUFFIX = "_en"


def encrypt_columns(
    df: DataFrame, cols: Sequence[str], key: str | FernetKey, in_place: bool = False
) -> DataFrame:
    """Replace each listed column by ``<name>_en`` holding its Fernet token.

    By default the token columns are appended after the remaining columns,
    in the listed order; with ``in_place`` each takes its plaintext
    column's position. The ciphertexts are produced by a generator (one
    output row per input row), so each is computed once and the token
    projection that uses it twice (token and MAC) stays in whole-stage code
    generation. Null stays null.
    """
    k = key if isinstance(key, FernetKey) else FernetKey(key)
    keep = [F.col(f"`{c}`") for c in df.columns if c not in cols]
    sealed = F.struct(*[seal(c, k).alias(f"__sealed{i}") for i, c in enumerate(cols)])
    staged = df.select(*keep, F.inline(F.array(sealed)))
    header = token_header()
    tokens = {c: token_from_sealed(header, F.col(f"__sealed{i}"), k).alias(f"{c}{SUFFIX}") for i, c in enumerate(cols)}
    if in_place:
        return staged.select(*[tokens[c] if c in tokens else F.col(f"`{c}`") for c in df.columns])
    return staged.select(*keep, *tokens.values())


def decrypt_columns(df: DataFrame, cols: Sequence[str], key: str | FernetKey, strict: bool = True) -> DataFrame:
    """Decrypt the listed token columns in place, restoring their plain names.

    Names may be given with or without the ``_en`` suffix. Only the listed
    columns are renamed, and only a trailing suffix is removed, so an
    unrelated column such as ``date_end`` keeps its name.
    """
    k = key if isinstance(key, FernetKey) else FernetKey(key)
    present = set(df.columns)
    sources = {}
    for c in cols:
        if c in present and c.endswith(SUFFIX):
            sources[c] = c[: -len(SUFFIX)]
        elif f"{c}{SUFFIX}" in present:
            sources[f"{c}{SUFFIX}"] = c
        elif c in present:
            sources[c] = c
        else:
            raise ValueError(f"no column {c!r} or {c + SUFFIX!r} to decrypt")
    return df.select(
        *[
            fernet_decrypt(c, k, strict).alias(sources[c]) if c in sources else F.col(f"`{c}`")
            for c in df.columns
        ]
    )


def rotate_columns(
    df: DataFrame, cols: Sequence[str], old_key: str | FernetKey, new_key: str | FernetKey
) -> DataFrame:
    """Re-encrypt token columns from ``old_key`` to ``new_key`` in place.

    Each token is verified and decrypted inside the same expression that
    encrypts it again, so no plaintext column exists in the plan's output.
    A token that fails verification under ``old_key`` fails the query.
    """
    old = old_key if isinstance(old_key, FernetKey) else FernetKey(old_key)
    new = new_key if isinstance(new_key, FernetKey) else FernetKey(new_key)
    return df.select(
        *[fernet_encrypt(fernet_decrypt(c, old), new).alias(c) if c in cols else F.col(f"`{c}`") for c in df.columns]
    )
