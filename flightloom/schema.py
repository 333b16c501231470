"""Table schema definitions, shared by CSV column mapping, storage, constraint checks and database DDL."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    """A column definition with its Spark SQL type and constraints."""

    name: str
    type: str
    required: bool = False
    max_length: int | None = None
    bounds: tuple[int, int] | None = None
    domain: tuple[int, ...] | None = None
    default: int | None = None
    references: Table | None = None
    header: str | None = None

    @property
    def csv_header(self) -> str:
        """The column's CSV header name, defaulting to the uppercase column name."""
        return self.header or self.name.upper()


@dataclass(frozen=True)
class Table:
    """A flat table definition with its keys and storage layout.

    `partition_by` defines the partition directories, `cluster_by` co-locates rows with equal values in the same
    files, and `sort_by` sorts within each file. The two `interleave` columns are then Z-ordered (bit-interleaved),
    so each has a narrow value range per page. Together these enable index-like data skipping in Spark.
    """

    name: str
    fields: tuple[Field, ...]
    primary_key: tuple[str, ...] = ()
    unique: tuple[tuple[str, ...], ...] = ()
    partition_by: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    interleave: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        """The schema as a Spark DDL string."""
        return ", ".join(f"`{field.name}` {field.type}" for field in self.fields)

    @property
    def unique_keys(self) -> list[tuple[str, ...]]:
        """All unique keys, including the primary key if there is one."""
        return [key for key in (self.primary_key, *self.unique) if key]

    def pick(self, *names: str) -> tuple[Field, ...]:
        """Return the named fields, for reuse in another table definition."""
        by_name = {field.name: field for field in self.fields}
        return tuple(by_name[name] for name in names)
