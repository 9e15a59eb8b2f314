"""Flattening arbitrary nested columns of a DataFrame.

Structs become ``parent_child`` leaf columns; arrays are collapsed leaf by
leaf, each leaf taking the value of the last element in which it is not null;
arrays of plain values give their last non-null value.  Empty or absent values
give NULL leaves and the row count never changes.  Members whose name is in
``exclude`` are skipped at any depth.  Everything is one ``select`` of built-in
expressions, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _last_non_null(values: Column) -> Column:
    return F.try_element_at(F.filter(values, lambda v: v.isNotNull()), F.lit(-1))


def _field_of(name: str, extract):
    return lambda x: extract(x.getField(name))


def _collapsed(extract):
    # One-argument closures: Spark's higher-order functions read the arity.
    return lambda x: _last_non_null(F.transform(x, lambda e: extract(e)))


def _element_leaves(data_type: T.DataType, name: str, exclude, sep: str):
    """(leaf name, function of one value giving the leaf)."""
    if isinstance(data_type, T.StructType):
        for field in data_type.fields:
            if field.name in exclude:
                continue
            for leaf_name, extract in _element_leaves(field.dataType, f"{name}{sep}{field.name}", exclude, sep):
                yield leaf_name, _field_of(field.name, extract)
    elif isinstance(data_type, T.ArrayType):
        for leaf_name, extract in _element_leaves(data_type.elementType, name, exclude, sep):
            yield leaf_name, _collapsed(extract)
    else:
        yield name, (lambda x: x)


def flatten_columns(df: DataFrame, columns=None, exclude=("",), sep: str = "_") -> DataFrame:
    """Replace nested columns (all struct and array columns by default) with leaf columns.

    Raises ValueError when two leaves would get the same name.
    """
    nested = set(columns or [f.name for f in df.schema.fields
                             if isinstance(f.dataType, (T.StructType, T.ArrayType))])
    out, seen = [], set()
    for field in df.schema.fields:
        if field.name not in nested:
            leaves = [(field.name, F.col(field.name))]
        else:
            leaves = [(leaf_name, extract(F.col(field.name)))
                      for leaf_name, extract in _element_leaves(field.dataType, field.name, exclude, sep)]
        for leaf_name, leaf in leaves:
            if leaf_name in seen:
                raise ValueError(f"two leaves flatten to {leaf_name!r}")
            seen.add(leaf_name)
            out.append(leaf.alias(leaf_name))
    return df.select(*out)
