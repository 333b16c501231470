"""What each query returns, stated a second time in plain SQL for DuckDB. The tests compare the two."""

from __future__ import annotations

from importlib.resources import files

_DEFINITIONS = ("loaded_flights.sql", "staged_csv.sql")


def load_spec_sql(package: str, name: str) -> str:
    """The statement in `<package>/sql/<name>.sql`, ready to run on the input tables."""
    return with_definitions((files(package) / "sql" / f"{name}.sql").read_text("utf-8"))


def with_definitions(statement: str) -> str:
    """Put the shared definitions, such as `loaded` for the loaded flights, in front of a statement."""
    shared = ",\n".join(
        (files("flightloom") / "sql" / file).read_text("utf-8").rstrip()
        for file in _DEFINITIONS
    )
    return f"WITH\n{shared}\nSELECT * FROM (\n{statement})"
