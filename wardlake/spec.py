"""Table specifications: the table metadata used by the operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import DataType, StringType, StructField, StructType

# Builds an expression from a row in wire format (a DataFrame or a struct column) and the run date.
RowExpression = Callable[[DataFrame | Column, Column], Column]


def record(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


@dataclass(frozen=True, eq=False)
class SilverRule:
    """The business rule that selects a table's silver rows.

    ``keep`` is a filter predicate over the columns in ``reads``. ``columns`` lists the silver table's
    columns, each either a source column or a key in ``derived``. Set ``marker`` to a string or boolean
    that every matching row contains to filter out messages without it before parsing.
    """

    name: str
    reads: tuple[str, ...]
    keep: RowExpression
    columns: tuple[str, ...]
    derived: Mapping[str, RowExpression] = field(default_factory=dict)
    marker: str | bool | None = None

    @classmethod
    def matching(
        cls, name: str, column: str, value: str | bool, columns: tuple[str, ...]
    ) -> SilverRule:
        """Create a rule that selects rows where ``column`` equals ``value``."""
        return cls(
            name, (column,), lambda row, _: row[column] == value, columns, marker=value
        )

    @property
    def inputs(self) -> list[str]:
        """The source columns needed to build a silver row."""
        return [
            name
            for name in dict.fromkeys(self.reads + self.columns)
            if name not in self.derived
        ]


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A source table with a single integer primary key.

    ``parents`` maps each foreign key column to the table it references.
    ``summary_columns`` are the columns that help a person identify a row when inspecting messages.
    """

    name: str
    schema: StructType
    key: str
    topic_prefix: str
    namespace: str = "public"
    parents: Mapping[str, TableSpec] = field(default_factory=dict)
    summary_columns: tuple[str, ...] = ()
    rule: SilverRule | None = None

    def __post_init__(self) -> None:
        referenced = {
            self.key,
            *self.parents,
            *self.summary_columns,
            *(self.rule.inputs if self.rule else ()),
        }
        if unknown := referenced - set(self.columns):
            raise ValueError(f"{self.name} has no column {', '.join(sorted(unknown))}")

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def value_columns(self) -> list[str]:
        """All columns except the primary key."""
        return [name for name in self.columns if name != self.key]

    @property
    def topic(self) -> str:
        """The name of this table's CDC topic."""
        return f"{self.topic_prefix}.{self.namespace}.{self.name}"

    @property
    def text_schema(self) -> StructType:
        """The schema with every column typed as a string, as read from CSV."""
        return record(**dict.fromkeys(self.columns, StringType()))


def get_topics(tables: Iterable[TableSpec]) -> list[str]:
    return [table.topic for table in tables]


def sort_by_dependency(tables: Iterable[TableSpec]) -> list[TableSpec]:
    """Sort tables topologically, so that each comes after the tables it references."""

    def get_depth(table: TableSpec) -> int:
        return 1 + max(map(get_depth, table.parents.values()), default=0)

    return sorted(tables, key=get_depth)


def with_topic_prefix(
    tables: Iterable[TableSpec], topic_prefix: str
) -> dict[str, TableSpec]:
    """Return copies of the specs with a new topic prefix, keyed by name. ``tables`` must include all parent tables."""
    updated: dict[str, TableSpec] = {}
    for table in sort_by_dependency(tables):
        parents = {
            column: updated[parent.name] for column, parent in table.parents.items()
        }
        updated[table.name] = replace(table, topic_prefix=topic_prefix, parents=parents)
    return updated
