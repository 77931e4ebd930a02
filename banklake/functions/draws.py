"""Deterministic hash-based random values for auditable sampling and audience selection."""

from __future__ import annotations

from banklake.functions.rules import literal


def hash_uniform(*keys: str, salt: str) -> str:
    """Hash the key columns and salt to a uniform value in [0, 1).

    Uses the first 32 bits of the MD5 of the keys and salt joined by '|'. Unlike ``rand()``, the result
    is stable across runs, repartitioning and task retries. Different salts give independent values.
    """
    hash_inputs = ", ".join(
        [*(f"CAST({key} AS STRING)" for key in keys), literal(salt)]
    )
    return f"CAST(conv(left(md5(concat_ws('|', {hash_inputs})), 8), 16, 10) AS BIGINT) / {2**32}D"
