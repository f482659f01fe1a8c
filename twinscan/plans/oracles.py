"""DuckDB statements of what some jobs return, over the input tables
registered as views under their names. Tests compare the jobs with them."""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def _load(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text()


ORACLES: dict[str, str] = {}
if _SQL_DIR.is_dir():
    for _p in sorted(_SQL_DIR.glob("*.sql")):
        ORACLES[_p.stem] = _p.read_text()
