"""Removing empty values at every depth, against a recursive Python version."""

import math
import random

from pyspark.sql import types as T

from skyledger.operators.readings import nested_items, prune_nested

LEAVES = {T.StringType(): ["", " ", "x", None], T.LongType(): [0, 3, None], T.DoubleType(): [0.0, -0.0, 1.5, math.nan, None],
          T.BooleanType(): [True, False, None]}


def random_type(rng, depth):
    kind = rng.choice(["leaf", "struct", "array", "map"]) if depth else "leaf"
    if kind == "struct":
        return T.StructType([T.StructField(f"f{i}", random_type(rng, depth - 1)) for i in range(rng.randint(1, 3))])
    if kind == "array":
        return T.ArrayType(random_type(rng, depth - 1))
    if kind == "map":
        return T.MapType(T.StringType(), random_type(rng, depth - 1))
    return rng.choice(list(LEAVES))


def random_value(rng, kind):
    if kind in LEAVES:
        return rng.choice(LEAVES[kind])
    if rng.random() < 0.1:
        return None
    if isinstance(kind, T.StructType):
        return tuple(random_value(rng, f.dataType) for f in kind.fields)
    if isinstance(kind, T.ArrayType):
        return [random_value(rng, kind.elementType) for _ in range(rng.randint(0, 3))]
    return {key: random_value(rng, kind.valueType) for key in rng.sample("abc", rng.randint(0, 3))}


def pruned(value):
    if isinstance(value, tuple):
        left = tuple(map(pruned, value))
        return left if any(v is not None for v in left) else None
    if isinstance(value, list):
        return [v for v in map(pruned, value) if v is not None] or None
    if isinstance(value, dict):
        return {k: v for k, v in ((k, pruned(v)) for k, v in value.items()) if v is not None} or None
    return None if value in (None, "", 0) else value


def plain(value):
    if isinstance(value, (tuple, list)):
        return type(value)(map(plain, value)) if isinstance(value, list) else tuple(map(plain, value))
    if isinstance(value, dict):
        return {k: plain(v) for k, v in value.items()}
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


def test_pruning_at_every_depth(spark):
    rng = random.Random(7)
    for _ in range(6):
        kinds = [random_type(rng, 3) for _ in range(3)]
        schema = T.StructType([T.StructField("seq", T.LongType())] + [T.StructField(f"c{i}", kind) for i, kind in enumerate(kinds)])
        rows = [(0, *[random_value(rng, kind) for kind in kinds]) for _ in range(40)]
        once = prune_nested(spark.createDataFrame(rows, schema).coalesce(1))
        got = [plain(tuple(r)) for r in once.collect()]
        assert got == [plain((0, *map(pruned, row[1:]))) for row in rows]
        assert [plain(tuple(r)) for r in prune_nested(once).collect()] == got


def test_items_of_readings(spark):
    columns = ("seq long, wind_speed double, wind_deg long, wind_gust double, weather_id long, weather_main string, "
               "weather_description string, weather_icon string, rain_1h double, snow_1h double")
    rows = [(0, 0.0, 0, None, 500, "Rain", "", " ", 0.4, 0.0), (1, -0.0, None, math.nan, 0, "", None, "", None, 0.0)]
    got = prune_nested(nested_items(spark.createDataFrame(rows, columns))).orderBy("seq").collect()
    assert plain(tuple(got[0])) == (0, None, [(500, "Rain", None, " ")], ((0.4,), None))
    assert plain(tuple(got[1])) == (1, (None, None, "NaN"), None, None)
