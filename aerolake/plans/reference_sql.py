"""Reference SQL for the jobs, as DuckDB statements over the landed tables.

Each ``<job>.sql`` file beside this module states in plain SQL what the job
of that name returns; the tests run it over the same tables and compare. A
file writes ``ISO_UTC[expr]`` where a reading-time text is read as a UTC
instant; it expands to the rule of ``aerolake.functions.timeparse``.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent

# The reading-time rule in DuckDB: the same accepted layouts, hours 00-23, offsets
# applied, text without one taken as UTC, anything else null.
_ISO_UTC = (
    "(CASE WHEN regexp_full_match({e}, '(\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}})"
    "(:\\d{{2}}(\\.\\d+)?)?(Z|[+-]\\d{{2}}:\\d{{2}})?') AND substr({e}, 12, 2) <= '23' "
    "THEN TRY_CAST(substr({e}, 1, 16) "
    "|| coalesce(nullif(regexp_extract({e}, '^.{{16}}(:\\d{{2}}(\\.\\d+)?)', 1), ''), ':00') "
    "|| CASE WHEN regexp_extract({e}, '([+-]\\d{{2}}:\\d{{2}})$', 1) = '' THEN '+00:00' "
    "ELSE regexp_extract({e}, '([+-]\\d{{2}}:\\d{{2}})$', 1) END AS TIMESTAMPTZ) "
    "AT TIME ZONE 'UTC' END)"
)


def expand_macros(sql: str) -> str:
    return re.sub(r"ISO_UTC\[(.+?)\]", lambda m: _ISO_UTC.format(e=m.group(1)), sql)


def reference_sql() -> dict[str, str]:
    """Job name to its DuckDB statement."""
    return {p.stem: expand_macros(p.read_text(encoding="utf-8")) for p in sorted(_HERE.glob("*.sql"))}
