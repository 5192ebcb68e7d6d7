"""Reference SQL (DuckDB dialect) that states what several jobs return.

Each ``<name>.sql`` beside the operator modules is a complete query over the
input tables registered as views under their own names. A file whose first
line is ``-- uses: release_tables`` continues the WITH list of
``release_tables.sql``, which defines the cleaned feed and the five release
tables once; a following ``-- feed: NAME`` line builds them from the rows of
another reference query instead of the ``food_records`` table. Tests run these queries in DuckDB and compare the results with
the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent
# Reference SQL sits beside the code of its job: operators, plans and sources.
_FOLDERS = [_HERE, _HERE.parent / "plans", _HERE.parent / "sources"]
_USES = "-- uses: release_tables"
_FEED = "-- feed: "


def _locate(name: str) -> Path:
    for folder in _FOLDERS:
        path = folder / f"{name}.sql"
        if path.exists():
            return path
    raise FileNotFoundError(f"no reference SQL for {name}")


def reference_sql(name: str, folder: Path | None = None) -> str:
    """The reference query for job ``name``."""
    path = (folder / f"{name}.sql") if folder else _locate(name)
    text = path.read_text(encoding="utf-8")
    if text.startswith(_USES):
        prefix = (_HERE / "release_tables.sql").read_text(encoding="utf-8").rstrip()
        body = text[len(_USES):].lstrip("\n")
        if body.startswith(_FEED):
            # The feed comes from another reference query; as a CTE named
            # food_records it takes the place of the input table.
            line, _, body = body.partition("\n")
            feed = reference_sql(line[len(_FEED):].strip()).strip().rstrip(";")
            head, _, rest = prefix.partition("\nWITH ")
            prefix = f"{head}\nWITH food_records AS (\n{feed}\n),\n{rest}"
        return f"{prefix},\n{body}"
    return text


def available(folder: Path | None = None) -> list[str]:
    """Names of the jobs that have reference SQL in ``folder``."""
    folders = [folder] if folder else _FOLDERS
    return sorted(p.stem for f in folders for p in f.glob("*.sql") if p.stem != "release_tables")
