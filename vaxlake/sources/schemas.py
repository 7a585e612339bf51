"""Schemas of series whose readings gain fields over time."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.types import ArrayType, DataType, StructField, StructType


def widened(known: DataType, found: DataType) -> DataType:
    """``known`` with the fields, at any depth, that only ``found`` has; known fields keep their types."""
    if isinstance(known, ArrayType) and isinstance(found, ArrayType):
        return ArrayType(widened(known.elementType, found.elementType), known.containsNull)
    if not (isinstance(known, StructType) and isinstance(found, StructType)):
        return known
    other = {f.name: f for f in found.fields}
    fields = [StructField(f.name, widened(f.dataType, other[f.name].dataType) if f.name in other else f.dataType) for f in known.fields]
    names = set(known.names)
    return StructType(fields + [f for f in found.fields if f.name not in names])


def typed_like(found: DataType, documented: DataType) -> DataType:
    """``found`` with the documented types of the fields that ``documented`` has, at any depth.

    A sample of whole numbers would otherwise make a field of decimals an integer for good.
    """
    if isinstance(found, ArrayType) and isinstance(documented, ArrayType):
        return ArrayType(typed_like(found.elementType, documented.elementType), True)
    if not (isinstance(found, StructType) and isinstance(documented, StructType)):
        return documented
    types = {f.name: f.dataType for f in documented.fields}
    return StructType([StructField(f.name, typed_like(f.dataType, types[f.name]) if f.name in types else f.dataType) for f in found.fields])


def inferred(spark: SparkSession, path: str, **options: str) -> StructType:
    """The schema of multi-line JSON files. Fields that are null throughout are left out, as they show no type."""
    return spark.read.options(multiLine="true", mode="FAILFAST", dropFieldIfAllNull="true", **options).json(path).schema
