"""Types for declaring table schemas and constraints."""

from dataclasses import dataclass
from enum import Enum

from pyspark.sql.types import ArrayType, DataType, StructField, StructType


class OnDelete(Enum):
    """The referential action applied to a row when its parent is deleted."""

    RESTRICT = "restrict"
    CASCADE = "cascade"
    SET_NULL = "set null"


class TimeDefault(Enum):
    """A default that depends on when the row is written."""

    NOW = "now"


@dataclass(frozen=True)
class Parent:
    """The target of a foreign key: a row of ``table``, which must have ``role`` if one is set."""

    table: str
    role: str | None = None
    on_delete: OnDelete = OnDelete.RESTRICT


@dataclass(frozen=True)
class Field:
    """A column and its constraints.

    ``length`` is in characters. ``check`` is a SQL condition that fails only when false, not null.
    ``unique`` is case- and accent-insensitive. A column with a ``role`` is required only for
    accounts that have that role.
    """

    name: str
    type: DataType
    required: bool = True
    length: int | None = None
    check: str | None = None
    default: str | int | bool | TimeDefault | None = None
    unique: bool = False
    parent: Parent | None = None
    role: str | None = None

    @property
    def is_list(self) -> bool:
        return isinstance(self.type, ArrayType)


@dataclass(frozen=True)
class Table:
    """A table whose first ``key_width`` columns are its primary key.

    ``noun`` is the singular entity name. A ``feed`` has at-least-once delivery, so it may contain
    exact duplicates.
    """

    name: str
    noun: str
    fields: tuple[Field, ...]
    feed: bool = False
    key_width: int = 1

    def __getitem__(self, name: str) -> Field:
        return {field.name: field for field in self.fields}[name]

    @property
    def id(self) -> str:
        return self.fields[0].name

    @property
    def key(self) -> list[str]:
        return self.columns[: self.key_width]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    @property
    def unique_columns(self) -> list[str]:
        return [field.name for field in self.fields if field.unique]

    @property
    def schema(self) -> StructType:
        """The storage schema. All columns are nullable because rows may violate constraints."""
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )


def role_flag(role: str) -> str:
    """Return the name of the ``accounts`` column that flags whether an account has ``role``."""
    return f"is_{role}"
