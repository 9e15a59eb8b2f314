"""The keyed landing table: first-writer inserts, batch admission, upserts,
lookups and single-field corrections.

The landing table holds one row per key, by default (``locationtime``,
``timezoneloc``), partitioned by ``day``.  Parquet has no transactions, so every
write here is a pure DataFrame computation followed by an append or a rewrite
of whole day partitions; the write protocol lives in :mod:`skyledger.plans`.

"First" and "latest" always follow explicit order columns (``seq``,
``fetched_at``...), never the row order, which Spark does not keep.  Winners are
picked with ``min_by``/``max_by`` aggregates, which combine partially before the
shuffle: a hot key costs one small partial row per task, not a skewed task.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.functions.times import month_name, utc_day_string, utc_time_string
from skyledger.functions.values import LANDING_DECIMAL, blank_empty, nan_to_null, to_landing_decimal

LOG = logging.getLogger(__name__)

ZONE_KEY = ("locationtime", "timezoneloc")
CITY_KEY = ("locationtime", "location")

# Rows of one key beyond which they are combined before they meet in one task.
CROWDED = 100_000

# The landing table's columns and types, in stored order.
LANDING_SCHEMA = T.StructType([
    T.StructField("locationtime", T.StringType()),
    T.StructField("timezoneloc", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("lat", LANDING_DECIMAL),
    T.StructField("lon", LANDING_DECIMAL),
    T.StructField("dt", T.LongType()),
    T.StructField("temp", LANDING_DECIMAL),
    T.StructField("feels_like", LANDING_DECIMAL),
    T.StructField("pressure", T.LongType()),
    T.StructField("humidity", T.LongType()),
    T.StructField("dew_point", LANDING_DECIMAL),
    T.StructField("clouds", T.LongType()),
    T.StructField("wind_speed", LANDING_DECIMAL),
    T.StructField("wind_deg", T.LongType()),
    T.StructField("weather_id", T.LongType()),
    T.StructField("weather_main", T.StringType()),
    T.StructField("weather_description", T.StringType()),
    T.StructField("rain_1h", LANDING_DECIMAL),
    T.StructField("month", T.StringType()),
    T.StructField("job_id", T.StringType()),
    T.StructField("day", T.StringType()),
])

# Columns derived from the key or identifying the arrival; never blanked.
IDENTITY_COLUMNS = ("locationtime", "timezoneloc", "location", "seq", "dt", "month", "day", "job_id")


def with_locationtime(staged: DataFrame) -> DataFrame:
    return staged.withColumn("locationtime", utc_time_string("dt"))


def first_per_key(rows: DataFrame, key, order, pick=min) -> DataFrame:
    """One whole row per key: the smallest (``pick=min``) or largest order.

    The key columns are the grouping's own, so a join on them that follows needs no other shuffle.
    """
    agg = F.min_by if pick is min else F.max_by
    order_col = F.struct(*[F.col(c) for c in order]) if len(order) > 1 else F.col(order[0])
    winner = agg(F.struct(*[F.col(c) for c in rows.columns]), order_col)
    return (rows.groupBy(*key).agg(winner.alias("_row"))
            .select(*[F.col(c) if c in key else F.col("_row")[c].alias(c) for c in rows.columns]))


def first_stored_per_key(rows: DataFrame, key, order, pick=min) -> DataFrame:
    """:func:`first_per_key` for rows that are cheap to read again, such as those of a stored table.

    Most keys have few rows, so combining them before the shuffle hardly thins them out, but
    sorts whole inputs and spills them.  Here only crowded keys are combined first; they are
    few by definition, so their list is broadcast.
    """
    key = list(key)
    crowded = F.broadcast(rows.groupBy(*key).count().where(F.col("count") > CROWDED).select(*key))
    usual = first_per_key(rows.join(crowded, key, "left_anti").repartition(*key), key, order, pick)
    return usual.unionByName(first_per_key(rows.join(crowded, key, "left_semi"), key, order, pick)).select(*rows.columns)


def insert_if_absent(staged: DataFrame, landed: DataFrame, key=ZONE_KEY, order=("seq",),
                     choose=first_stored_per_key) -> DataFrame:
    """Staged rows to append: the first arrival of each key that is not landed yet.

    Staged rows with a null key part are skipped.  Later rows at a key lose,
    whatever their values, so appending the result and running again gives
    nothing.
    """
    rows = with_locationtime(staged)
    for part in key:
        rows = rows.where(F.col(part).isNotNull())
    winners = choose(rows, key, order)
    return winners.join(landed.select(*key), list(key), "left_anti")


def insert_if_absent_rows(staged: DataFrame, landed: DataFrame, key=ZONE_KEY) -> DataFrame:
    """:func:`insert_if_absent` reduced to the reported columns."""
    other = "location" if "timezoneloc" in key else "timezoneloc"
    return insert_if_absent(staged, landed, key).select(*key, other, "seq", "dt", "temp")


def to_landing_rows(readings: DataFrame, blank: bool = False) -> DataFrame:
    """Readings in the landing table's layout.

    Doubles become ``decimal(38,10)``; ``locationtime``, ``month`` and ``day`` are
    derived from ``dt``.  With ``blank``, empty values (null, NaN, empty text,
    numeric zero) of the value columns become NULL first, as a stored item
    drops them.
    """
    cols = []
    for field in LANDING_SCHEMA.fields:
        name = field.name
        if name == "locationtime":
            col = utc_time_string("dt")
        elif name == "month":
            col = month_name("dt")
        elif name == "day":
            col = utc_day_string("dt")
        elif name in readings.columns:
            col = F.col(name)
            src_type = readings.schema[name].dataType
            if blank and name not in IDENTITY_COLUMNS:
                if isinstance(src_type, (T.DoubleType, T.FloatType)):
                    col = nan_to_null(col)
                col = blank_empty(col, src_type if not isinstance(src_type, T.FloatType) else T.DoubleType())
            if isinstance(field.dataType, T.DecimalType) and not isinstance(src_type, T.DecimalType):
                col = to_landing_decimal(col)
        else:
            col = F.lit(None)
        cols.append(col.cast(field.dataType).alias(name))
    return readings.select(*cols)


def admit_batches(staged: DataFrame, landed: DataFrame, batch_size: int = 25,
                  key=ZONE_KEY, checkpoint: bool = True):
    """Land staged readings in all-or-nothing groups of ``batch_size``.

    Row ``seq`` belongs to batch ``floor(seq / batch_size)``.  Batches are judged
    in ascending ``batch_id``: a batch is admitted only if none of its rows has a
    null key part, no key occurs twice in it, and none of its keys is landed or
    in an earlier *admitted* batch.

    The sequential rule is solved exactly without visiting batches one by one.
    Batches failing the local checks are rejected at once.  Of the rest, only
    keys shared by several candidate batches can cause a conflict, so the rounds
    run over those (batch, key) links alone: in each round an undecided batch is
    rejected when one of its keys has an admitted batch, and admitted when it is
    the smallest undecided batch of every one of its keys.  The smallest
    undecided batch is always decided, so the loop ends; each round's state is
    checkpointed to keep the plan short.

    Returns ``(admitted_rows, rejected_batch_ids)``.
    """
    rows = with_locationtime(staged).withColumn(
        "batch_id", F.floor(F.col("seq") / F.lit(batch_size)).cast("long"))
    key = list(key)
    key_counts = rows.groupBy("batch_id", *key).agg(F.count(F.lit(1)).alias("_n"))
    landed_keys = landed.select(*key).withColumn("_landed", F.lit(True))
    flagged = key_counts.join(landed_keys, key, "left")
    if checkpoint:
        # Every later step reads these (batch, key) rows; compute them once.
        flagged = flagged.checkpoint()
    bad_key = F.col("_n") > 1
    for part in key:
        bad_key = bad_key | F.col(part).isNull()
    bad_key = bad_key | F.col("_landed").isNotNull()
    verdict = flagged.groupBy("batch_id").agg(F.max(bad_key.cast("int")).alias("_bad"))
    candidate_links = (flagged.join(verdict.where(F.col("_bad") == 0), "batch_id", "left_semi")
                       .select("batch_id", *key))
    shared = (candidate_links.groupBy(*key).agg(F.count(F.lit(1)).alias("_batches"))
              .where(F.col("_batches") > 1).drop("_batches"))
    links = candidate_links.join(shared, key, "left_semi")
    if checkpoint:
        links = links.checkpoint()
    status = links.select("batch_id").distinct().withColumn("_state", F.lit("open"))
    rounds = 0
    while True:
        if checkpoint:
            status = status.checkpoint()
        if status.where(F.col("_state") == "open").isEmpty():
            break
        rounds += 1
        live = links.join(status.where(F.col("_state") != "rejected"), "batch_id")
        per_key = live.groupBy(*key).agg(
            F.min(F.when(F.col("_state") == "open", F.col("batch_id"))).alias("_first_open"),
            F.max((F.col("_state") == "admitted").cast("int")).alias("_has_admitted"))
        per_batch = (live.where(F.col("_state") == "open").join(per_key, key)
                     .groupBy("batch_id").agg(
                         F.max("_has_admitted").alias("_blocked"),
                         F.min((F.col("_first_open") == F.col("batch_id")).cast("int")).alias("_first")))
        decided = per_batch.select(
            "batch_id",
            F.when(F.col("_blocked") == 1, F.lit("rejected"))
             .when(F.col("_first") == 1, F.lit("admitted"))
             .otherwise(F.lit("open")).alias("_new"))
        status = (status.join(decided, "batch_id", "left")
                  .select("batch_id", F.coalesce("_new", "_state").alias("_state")))
    LOG.info("batch admission decided in %d rounds", rounds)
    linked_rejected = status.where(F.col("_state") == "rejected").select("batch_id")
    admitted_ids = (verdict.where(F.col("_bad") == 0).select("batch_id")
                    .join(linked_rejected, "batch_id", "left_anti"))
    rejected_ids = verdict.select("batch_id").join(admitted_ids, "batch_id", "left_anti")
    admitted = (rows.join(admitted_ids, "batch_id", "left_semi")
                .select("batch_id", "seq", "locationtime", "timezoneloc", "location", "temp"))
    return admitted, rejected_ids


def unapplied_loads(staged: DataFrame, ledger: DataFrame) -> DataFrame:
    """Staged jobs whose ``job_id`` is not in the ledger, with their row counts."""
    per_job = staged.groupBy("job_id").agg(F.count(F.lit(1)).alias("rows"))
    return per_job.join(ledger.select("job_id"), "job_id", "left_anti")


def upsert(landed: DataFrame, staged: DataFrame, key=ZONE_KEY):
    """Replace whole landed items with the latest staged reading of their key.

    The latest staged row per key (largest ``fetched_at``, then ``seq``) is
    blanked of empty values and stored in the landing layout; it replaces the
    landed row at its key or is added.  Returns ``(table, changed_rows)``.
    """
    rows = with_locationtime(staged)
    for part in key:
        rows = rows.where(F.col(part).isNotNull())
    rows = rows.select(*[c for c in rows.columns if c in (*LANDING_SCHEMA.names, "fetched_at")])
    latest = first_stored_per_key(rows, key, ("fetched_at", "seq"), pick=max)
    changed = to_landing_rows(latest, blank=True)
    kept = landed.join(changed.select(*key), list(key), "left_anti")
    return kept.unionByName(changed.select(*landed.columns)), changed


def rekey(landed: DataFrame, staged: DataFrame, old_key=ZONE_KEY, new_key=CITY_KEY) -> DataFrame:
    """The landing table under a new key, with the readings that only the old key had kept out.

    Landed rows that share a new key leave the one whose old key is smallest.  A staged
    reading comes in if its old key is landed and its new one isn't; the first arrival wins.
    Rekeying the result changes nothing.
    """
    kept = first_stored_per_key(landed, new_key, (*old_key, "seq"))
    rows = with_locationtime(staged.select(*[c for c in staged.columns if c in LANDING_SCHEMA.names]))
    kept_out = rows.join(landed.select(*old_key).distinct(), list(old_key), "left_semi")
    return kept.unionByName(to_landing_rows(insert_if_absent(kept_out, landed, new_key, choose=first_per_key)).select(*landed.columns))


def lookup(landed: DataFrame, wanted: DataFrame, key=ZONE_KEY) -> DataFrame:
    """Landed rows whose key is among the wanted keys, each once.

    The wanted keys are made distinct first (combining map-side), so a key that
    is wanted very often does not become a skewed build side.
    """
    return landed.join(wanted.select(*key).distinct(), list(key), "left_semi")


def _parses(value, data_type: T.DataType):
    if isinstance(data_type, T.StringType):
        return F.lit(True)
    return value.try_cast(data_type).isNotNull()


def apply_corrections(landed: DataFrame, corrections: DataFrame, key=ZONE_KEY):
    """Apply single-field corrections to the landing table.

    A correction applies when ``field`` names a non-key column exactly and
    ``new_value`` is null or parses as that column's type.  Per (key, field) the
    applicable correction with the latest ``corrected_at``, then the largest
    ``correction_id``, sets the value (null sets null).  A correction at an
    absent key creates that item, its other columns null.

    Returns ``(table, ignored)`` where ``ignored`` lists the corrections that do
    not apply, with the reason ``unknown_field`` or ``unparsable_value``.
    """
    key = list(key)
    fields = {f.name: f.dataType for f in landed.schema.fields if f.name not in key}
    known = F.col("field").isin(list(fields))
    parses = F.lit(False)
    for name, data_type in fields.items():
        parses = F.when(F.col("field") == name, _parses(F.col("new_value"), data_type)).otherwise(parses)
    checked = corrections.withColumn(
        "_reason", F.when(~known, F.lit("unknown_field"))
                   .when(F.col("new_value").isNotNull() & ~parses, F.lit("unparsable_value")))
    ignored = checked.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    valid = checked.where(F.col("_reason").isNull())
    latest = valid.groupBy(*key, "field").agg(
        F.max_by(F.col("new_value"), F.struct("corrected_at", "correction_id")).alias("new_value"))
    # One row per key; for each field a struct that is non-null only when set.
    wide = latest.groupBy(*key).agg(*[
        F.max(F.when(F.col("field") == name, F.struct(F.col("new_value").alias("v")))).alias(f"_set_{name}")
        for name in fields])
    joined = landed.join(wide, key, "full_outer")
    out = [F.col(k) for k in key]
    for name, data_type in fields.items():
        setter = F.col(f"_set_{name}")
        out.append(F.when(setter.isNotNull(), setter["v"].cast(data_type))
                   .otherwise(F.col(name)).alias(name))
    return joined.select(*out), ignored


# DuckDB statements over the tables stating what the operators above return.

INSERT_IF_ABSENT_SQL = """
WITH s AS (
  SELECT strftime(make_timestamp(dt * 1000000), '%Y-%m-%d %H:%M:%S') AS locationtime,
         timezoneloc, location, seq, dt, temp
  FROM hourly_readings WHERE timezoneloc IS NOT NULL),
w AS (SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY locationtime, timezoneloc ORDER BY seq) = 1)
SELECT * FROM w WHERE NOT EXISTS (
  SELECT 1 FROM landed_readings l WHERE l.locationtime = w.locationtime AND l.timezoneloc = w.timezoneloc)
"""

INSERT_IF_ABSENT_BY_CITY_SQL = """
WITH s AS (
  SELECT strftime(make_timestamp(dt * 1000000), '%Y-%m-%d %H:%M:%S') AS locationtime,
         location, timezoneloc, seq, dt, temp
  FROM hourly_readings),
w AS (SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY locationtime, location ORDER BY seq) = 1)
SELECT * FROM w WHERE NOT EXISTS (
  SELECT 1 FROM landed_readings l WHERE l.locationtime = w.locationtime AND l.location = w.location)
"""

LOAD_ONCE_SQL = """
SELECT job_id, count(*) AS rows FROM hourly_readings
WHERE job_id NOT IN (SELECT job_id FROM load_ledger) GROUP BY job_id
"""

LOOKUP_READINGS_SQL = """
SELECT locationtime, timezoneloc, location, seq, temp FROM landed_readings l
WHERE EXISTS (SELECT 1 FROM reading_corrections c
              WHERE c.locationtime = l.locationtime AND c.timezoneloc = l.timezoneloc)
"""


def _update_field_sql(columns: str) -> str:
    names = [f for f in LANDING_SCHEMA.fields if f.name not in ZONE_KEY]

    def duck_type(dt):
        if isinstance(dt, T.DecimalType):
            return "DECIMAL(38,10)"
        if isinstance(dt, T.LongType):
            return "BIGINT"
        return "VARCHAR"

    applicable = " OR ".join(
        f"(field = '{f.name}' AND (new_value IS NULL OR TRY_CAST(new_value AS {duck_type(f.dataType)}) IS NOT NULL))"
        for f in names)
    pivot = ",\n  ".join(
        f"max(CASE WHEN field = '{f.name}' THEN 1 END) AS s_{f.name}, "
        f"max(CASE WHEN field = '{f.name}' THEN CAST(new_value AS {duck_type(f.dataType)}) END) AS v_{f.name}"
        for f in names)
    pick = ",\n  ".join(
        f"CASE WHEN w.s_{f.name} = 1 THEN w.v_{f.name} ELSE l.{f.name} END AS {f.name}" for f in names)
    return f"""
WITH c AS (SELECT * FROM reading_corrections WHERE {applicable}),
latest AS (SELECT * FROM c QUALIFY row_number() OVER (
  PARTITION BY locationtime, timezoneloc, field ORDER BY corrected_at DESC, correction_id DESC) = 1),
w AS (SELECT locationtime, timezoneloc,
  {pivot}
  FROM latest GROUP BY locationtime, timezoneloc),
t AS (SELECT coalesce(l.locationtime, w.locationtime) AS locationtime,
  coalesce(l.timezoneloc, w.timezoneloc) AS timezoneloc,
  {pick}
  FROM landed_readings l FULL OUTER JOIN w
  ON l.locationtime = w.locationtime AND l.timezoneloc = w.timezoneloc)
SELECT {columns} FROM t
"""


UPDATE_FIELD_SQL = _update_field_sql("locationtime, timezoneloc, seq, temp, feels_like, humidity, pressure, weather_main, rain_1h")
CORRECTED_TABLE_SQL = _update_field_sql(
    "locationtime, timezoneloc, location, seq, temp, feels_like, humidity, pressure, weather_main, rain_1h")


def _ignored_corrections_sql() -> str:
    names = [f for f in LANDING_SCHEMA.fields if f.name not in ZONE_KEY]
    duck = {T.DecimalType: "DECIMAL(38,10)", T.LongType: "BIGINT"}
    known = ", ".join(f"'{f.name}'" for f in names)
    parses = " OR ".join(
        f"(field = '{f.name}' AND TRY_CAST(new_value AS {duck[type(f.dataType)]}) IS NOT NULL)"
        for f in names if type(f.dataType) in duck)
    strings = ", ".join(f"'{f.name}'" for f in names if type(f.dataType) not in duck)
    return f"""
SELECT *, CASE WHEN field NOT IN ({known}) THEN 'unknown_field' ELSE 'unparsable_value' END AS reason
FROM reading_corrections
WHERE field NOT IN ({known})
   OR (new_value IS NOT NULL AND field NOT IN ({strings}) AND NOT ({parses}))
"""


IGNORED_CORRECTIONS_SQL = _ignored_corrections_sql()
