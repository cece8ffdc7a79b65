"""Accessors for the key-value property arrays of app events. Each value is a struct with one field per type."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import get

from lendloom.functions import ColumnLike
from lendloom.functions.labels import first_match

VALUE_TYPES = ("bool", "int", "float", "string")


def get_string_property(properties: ColumnLike, key: str) -> Column:
    """Return the string value of the first entry with the given key, or null if the key is missing."""
    return get(F.filter(properties, lambda entry: entry["key"] == key), 0)["value"][
        "string_value"
    ]


def get_value_type(value: Column) -> Column:
    """Return the type name of the value's first non-null field, or 'empty' if all are null."""
    return first_match(
        {
            type_name: value[f"{type_name}_value"].isNotNull()
            for type_name in VALUE_TYPES
        },
        "empty",
    )
