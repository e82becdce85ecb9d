"""SQL expressions for deterministic pseudorandom numbers."""


def uniform_hash(seed: int, salt: str, *columns: str) -> str:
    """Return SQL for a uniform value in [0, 1) determined by ``seed``, ``salt`` and ``columns``.

    Hashing a row's key keeps its value stable across repartitioning, task retries, replays and
    restarts. Different salts produce independent values.
    """
    salted_seed = f"xxhash64({int(seed)}L, '{salt}')"
    return f"(shiftrightunsigned(xxhash64({salted_seed}, {', '.join(columns)}), 11) / {2**53}D)"
