"""The column rules written as DuckDB SQL, for the reference SQL of each query.

Each function returns an SQL expression over the given column expression;
the reference SQL constants beside the queries are composed from them so
that every rule is stated once.
"""

from __future__ import annotations

_WS = r"[ \t\n\x0B\f\r]"
_WS_CHARS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"
_NUMBER = _WS + r"*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?" + _WS + "*"


def number(x: str) -> str:
    """Text to a finite double by the number rule, else NULL."""
    v = f"TRY_CAST(trim({x}, {_WS_CHARS}) AS DOUBLE)"
    return f"(CASE WHEN regexp_full_match({x}, '{_NUMBER}') AND isfinite({v}) THEN {v} END)"


def normalized(x: str) -> str:
    return f"lower(regexp_replace({x}, '{_WS}', '', 'g'))"


def lenient_seconds(x: str) -> str:
    parts = [f"TRY_CAST(split_part({x}, ':', {i}) AS BIGINT)" for i in (1, 2, 3)]
    return (
        f"(CASE WHEN regexp_full_match({x}, '[0-9]+:[0-9]+:[0-9]+') "
        f"THEN {parts[0]} * 3600 + {parts[1]} * 60 + {parts[2]} END)"
    )


def strict_seconds(x: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({x}, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') "
        f"THEN CAST(substr({x}, 1, 2) AS BIGINT) * 3600 + CAST(substr({x}, 4, 2) AS BIGINT) * 60 "
        f"+ CAST(substr({x}, 7, 2) AS BIGINT) END)"
    )


def two_digits(n: str) -> str:
    return f"(CASE WHEN {n} < 10 THEN '0' ELSE '' END || CAST({n} AS VARCHAR))"


def label(s: str) -> str:
    """Seconds as HH:MM:SS with hours unwrapped; NULL stays NULL."""
    return (
        f"(CASE WHEN {s} IS NOT NULL THEN {two_digits(f'({s}) // 3600')} || ':' "
        f"|| {two_digits(f'(({s}) % 3600) // 60')} || ':' || {two_digits(f'({s}) % 60')} END)"
    )


def wrapped_label(s: str) -> str:
    return label(f"((({s}) % 86400) + 86400) % 86400")


def windows(t: str) -> str:
    """The three window starts holding second ``t``, for ``unnest``."""
    return f"[({t} // 10) * 10, ({t} // 10) * 10 - 10, ({t} // 10) * 10 - 20]"


def round2(x: str) -> str:
    """Round half up to 2 decimals from the shortest decimal text of a double."""
    return f"coalesce(CAST(round(TRY_CAST(CAST({x} AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE), round({x}, 2))"
