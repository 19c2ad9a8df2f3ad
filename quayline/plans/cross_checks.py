"""DuckDB SQL reference implementations of the jobs, used to verify their results independently.

``sql/<job>.sql`` runs against views named after the raw tables. It may use the relations
defined in ``sql/shared/``, such as ``lines`` and ``fixes``. DuckDB has no XXH64, so a few
statements also need a ``surrogate_key`` function, which the caller must register.
"""

from importlib.resources import files

_SQL_DIR = files("quayline.plans") / "sql"


def names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    file_names = (entry.name for entry in _SQL_DIR.iterdir())
    return sorted(
        name.removesuffix(".sql") for name in file_names if name.endswith(".sql")
    )


def is_self_contained(name: str) -> bool:
    """Return whether the named statement exists and runs without the ``surrogate_key`` function."""
    return name in names() and "surrogate_key(" not in load_statement(name)


def load_statement(name: str) -> str:
    """Load the named SQL statement with the shared relations prepended."""
    shared_sql = (_SQL_DIR / "shared" / "relations.sql").read_text(encoding="utf-8")
    job_sql = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    return f"{shared_sql}SELECT * FROM (\n{job_sql})"
