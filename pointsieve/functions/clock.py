"""SQL expressions for ``TIMESTAMP_NTZ`` arithmetic.

``date_trunc`` and ``timestampdiff`` convert through the session time zone, which shifts timestamps
that fall in a daylight-saving gap. These expressions avoid that conversion.
"""

MICROS_PER_HOUR = 3_600_000_000


def micros_since(timestamp_col: str, origin: str = "1970-01-01 00:00:00") -> str:
    """Return SQL for the whole microseconds elapsed from ``origin`` to ``timestamp_col``."""
    return (
        f"(({timestamp_col} - TIMESTAMP_NTZ '{origin}') div INTERVAL '0.000001' SECOND)"
    )


def start_of_hour(timestamp_col: str) -> str:
    """Return SQL that truncates ``timestamp_col`` to the hour."""
    return f"(CAST(CAST({timestamp_col} AS DATE) AS TIMESTAMP_NTZ) + make_dt_interval(0, hour({timestamp_col})))"
