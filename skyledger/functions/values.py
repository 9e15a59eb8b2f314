"""Value normalisation: NaN handling, the landing decimal type, empty values."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The landing table stores every floating value as this decimal.
LANDING_DECIMAL = T.DecimalType(38, 10)


def as_column(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes NULL, so it neither wins ``max`` nor poisons ``avg``."""
    col = as_column(c).cast("double")
    return F.nanvl(col, F.lit(None).cast("double"))


def to_landing_decimal(c) -> Column:
    """A double as ``decimal(38,10)``, rounded half up to 10 places.

    NaN, infinities and values too large for the type give NULL.
    """
    return as_column(c).try_cast(LANDING_DECIMAL)


def is_empty(c, data_type: T.DataType) -> Column:
    """True when a value counts as empty for a stored item.

    Null, the empty string, a numeric zero (0, 0.0, -0.0) and false are empty.
    NaN and strings of spaces are not.
    """
    col = as_column(c)
    if isinstance(data_type, T.StringType):
        return col.isNull() | (col == F.lit(""))
    if isinstance(data_type, T.BooleanType):
        return col.isNull() | ~col
    if isinstance(data_type, (T.ByteType, T.ShortType, T.IntegerType, T.LongType,
                              T.FloatType, T.DoubleType, T.DecimalType)):
        # NaN = 0 is false in Spark, so NaN survives; -0.0 = 0 is true.
        return col.isNull() | (col == F.lit(0))
    return col.isNull()


def prune_value(c, data_type: T.DataType) -> Column:
    """The value without what counts as empty at any depth, or NULL when nothing is left.

    Empty members of an object become NULL, empty elements of a list and entries of a map
    go.  An object, list or map that this leaves without values is empty itself.
    """
    if isinstance(data_type, T.StructType):
        fields = data_type.fields
        pruned = F.struct(*[prune_value(as_column(c).getField(f.name), f.dataType).alias(f.name) for f in fields])
        # The one-element list gives the pruned object a name, so it isn't written out for every member.
        return F.get(F.transform(F.array(pruned), lambda whole: F.when(
            reduce(or_, [whole.getField(f.name).isNotNull() for f in fields], F.lit(False)), whole)), 0)
    if isinstance(data_type, T.ArrayType):
        left = F.filter(F.transform(as_column(c), lambda x: prune_value(x, data_type.elementType)), lambda x: x.isNotNull())
        return F.get(F.transform(F.array(left), lambda x: F.when(F.size(x) > 0, x)), 0)
    if isinstance(data_type, T.MapType):
        left = F.map_filter(F.transform_values(as_column(c), lambda _, x: prune_value(x, data_type.valueType)), lambda _, x: x.isNotNull())
        return F.get(F.transform(F.array(left), lambda x: F.when(F.size(x) > 0, x)), 0)
    return blank_empty(c, data_type)


def blank_empty(c, data_type: T.DataType) -> Column:
    """The value, or NULL when it is empty in the sense of :func:`is_empty`."""
    return F.when(is_empty(c, data_type), F.lit(None).cast(data_type)).otherwise(as_column(c))
