"""Small helpers for building column expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, col, inline, isnull, struct

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def nulls_last(*names: str) -> list[Column]:
    """Build struct fields that sort by the named columns, ascending with nulls last.

    ``min`` over such a struct selects a group's first row with partial aggregation before the
    shuffle, whereas a ranking window would move the whole group to one task.
    """
    fields = []
    for name in names:
        fields += [isnull(name).alias(f"{name}_is_null"), col(name)]
    return fields


def explode_rows(*rows: dict[str, ColumnOrName]) -> Column:
    """Explode each input row into the given rows, which must have the same field names."""
    structs = [
        struct(*(as_column(value).alias(name) for name, value in row.items()))
        for row in rows
    ]
    return inline(array(*structs))
