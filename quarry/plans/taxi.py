"""Taxi-fare data preparation: validation, hashed splits, fitted scaling, exports and summaries.

The fare model's training set is built the way a feature pipeline should be:
rules reject bad trips, a hash of the pickup time assigns each trip to
train/valid/test (so equal pickup times always land together and the split is
repeatable on any engine), statistics are fitted on train rows only and the
same frozen transform is applied to every split, in batch or on a stream.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.hashing import md5_bucket, ts_text
from quarry.operators.ranking import top_k_per_group
from quarry.operators.stats import crosstab_with_margins, describe
from quarry.operators.validate import all_hold, reject_report
from quarry.session import scratch_path
from quarry.sources.tables import read_table

# Weekday names indexed by Spark's dayofweek (1 = Sunday), as the fare pipeline spells them.
TRAINING_DAY_NAMES = ["Sun", "Mon", "Tues", "Wed", "Thurs", "Fri", "Sat"]
# The shorter spelling used by the text export for the downstream trainer.
EXPORT_DAY_NAMES = ["Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat"]

# Bounding box of plausible pickups and dropoffs (strict bounds).
LON_RANGE = (-78.0, -70.0)
LAT_RANGE = (37.0, 45.0)
MIN_FARE = 2.5

SCALED_COLUMNS = ["pickuplon", "pickuplat", "dropofflon", "dropofflat", "latdiff", "londiff"]
TRAINING_COLUMNS = ["trip_id", "split", "fare_amount", "day_id", "hourofday", "pickuplon", "pickuplat",
                    "dropofflon", "dropofflat", "passengers", "latdiff", "londiff", "euclidean"]
NUMERIC_TRIP_COLUMNS = ["pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude",
                        "passenger_count", "trip_distance", "fare_amount", "tolls_amount"]


def _between(c: str, lo_hi: tuple[float, float]) -> Column:
    return (F.col(c) > lo_hi[0]) & (F.col(c) < lo_hi[1])


def trip_rules() -> dict[str, Column]:
    """Validation rules of the fare pipeline, by name (a null input fails its rule)."""
    return {
        "distance": F.col("trip_distance") > 0,
        "fare_positive": F.col("fare_amount") > 0,
        "fare_min": (F.col("fare_amount") + F.col("tolls_amount")) >= MIN_FARE,
        "pickup_lon": _between("pickup_longitude", LON_RANGE),
        "dropoff_lon": _between("dropoff_longitude", LON_RANGE),
        "pickup_lat": _between("pickup_latitude", LAT_RANGE),
        "dropoff_lat": _between("dropoff_latitude", LAT_RANGE),
        "passengers": F.col("passenger_count") > 0,
    }


def day_name(ts: Column, names: list[str]) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in names]), F.dayofweek(ts))


def pickup_bucket(n: int) -> Column:
    """Hash bucket of the pickup time's text; equal pickup times share a bucket."""
    return md5_bucket(ts_text(F.col("pickup_datetime")), n)


def split_of_bucket(b: Column) -> Column:
    return F.when(b < 2, "train").when(b == 2, "valid").otherwise("test")


def raw_features(trips: DataFrame) -> DataFrame:
    """Valid trips with their split and unscaled features (rules as in ``trip_rules``)."""
    valid = trips.filter(all_hold(trip_rules()))
    return valid.select(
        "trip_id",
        split_of_bucket(pickup_bucket(4)).alias("split"),
        (F.col("fare_amount") + F.col("tolls_amount")).alias("fare_amount"),
        day_name(F.col("pickup_datetime"), TRAINING_DAY_NAMES).alias("dayofweek"),
        F.hour("pickup_datetime").alias("hourofday"),
        F.col("pickup_longitude").alias("pickuplon"),
        F.col("pickup_latitude").alias("pickuplat"),
        F.col("dropoff_longitude").alias("dropofflon"),
        F.col("dropoff_latitude").alias("dropofflat"),
        F.col("passenger_count").cast("double").alias("passengers"),
        (F.col("pickup_latitude") - F.col("dropoff_latitude")).alias("latdiff"),
        (F.col("pickup_longitude") - F.col("dropoff_longitude")).alias("londiff"),
    )


@dataclass
class TaxiTransform:
    """Statistics fitted on train rows: min/max per scaled column and the weekday vocabulary."""

    minimums: dict[str, float] = field(default_factory=dict)
    maximums: dict[str, float] = field(default_factory=dict)
    day_vocabulary: list[str] = field(default_factory=list)
    rejected_rows: int = 0

    def to_json(self) -> str:
        return json.dumps(self.__dict__, sort_keys=True)

    @classmethod
    def from_json(cls, text: str) -> "TaxiTransform":
        return cls(**json.loads(text))

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame([(self.to_json(),)], "transform string").coalesce(1).write.mode(
            "overwrite").text(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TaxiTransform":
        return cls.from_json(spark.read.text(path).first()[0])


def fit_taxi_transform(trips: DataFrame) -> TaxiTransform:
    """Fit scaling bounds, the weekday vocabulary and the reject count in one aggregation pass.

    Only 12 bounds, 7 weekday counts and one reject count reach the driver.
    """
    ok = all_hold(trip_rules())
    rows = trips.select(ok.alias("__ok"), split_of_bucket(pickup_bucket(4)).alias("split"),
                        day_name(F.col("pickup_datetime"), TRAINING_DAY_NAMES).alias("dayofweek"),
                        F.col("pickup_longitude").alias("pickuplon"), F.col("pickup_latitude").alias("pickuplat"),
                        F.col("dropoff_longitude").alias("dropofflon"), F.col("dropoff_latitude").alias("dropofflat"),
                        (F.col("pickup_latitude") - F.col("dropoff_latitude")).alias("latdiff"),
                        (F.col("pickup_longitude") - F.col("dropoff_longitude")).alias("londiff"))
    train = F.col("__ok") & (F.col("split") == "train")
    aggs = [F.count_if(~F.col("__ok")).alias("rejected")]
    for c in SCALED_COLUMNS:
        aggs += [F.min(F.when(train, F.col(c))).alias(f"min_{c}"), F.max(F.when(train, F.col(c))).alias(f"max_{c}")]
    aggs += [F.count_if(train & (F.col("dayofweek") == d)).alias(f"day_{d}") for d in TRAINING_DAY_NAMES]
    row = rows.agg(*aggs).first()
    days = sorted(((row[f"day_{d}"], d) for d in TRAINING_DAY_NAMES if row[f"day_{d}"]), key=lambda t: (-t[0], t[1]))
    return TaxiTransform(
        minimums={c: row[f"min_{c}"] for c in SCALED_COLUMNS},
        maximums={c: row[f"max_{c}"] for c in SCALED_COLUMNS},
        day_vocabulary=[d for _, d in days],
        rejected_rows=int(row["rejected"]),
    )


def apply_taxi_transform(trips: DataFrame, t: TaxiTransform) -> DataFrame:
    """Row-wise transform with frozen statistics; works on batch and streaming frames alike."""
    feats = raw_features(trips)
    vocab = F.create_map(*[x for i, d in enumerate(t.day_vocabulary) for x in (F.lit(d), F.lit(i))]) \
        if t.day_vocabulary else None
    out = {}
    for c in SCALED_COLUMNS:
        lo, hi = t.minimums.get(c), t.maximums.get(c)
        if lo is None or hi is None or hi == lo:
            out[c] = F.lit(0.0)
        else:
            out[c] = (F.col(c) - F.lit(lo)) / F.lit(hi - lo)
    day_id = F.coalesce(F.element_at(vocab, F.col("dayofweek")), F.lit(-1)) if vocab is not None else F.lit(-1)
    return feats.select(
        "trip_id", "split", "fare_amount", day_id.cast("int").alias("day_id"),
        F.col("hourofday").cast("int").alias("hourofday"),
        *[out[c].cast("double").alias(c) for c in ["pickuplon", "pickuplat", "dropofflon", "dropofflat"]],
        "passengers",
        out["latdiff"].alias("latdiff"), out["londiff"].alias("londiff"),
        F.sqrt(F.col("latdiff") ** 2 + F.col("londiff") ** 2).alias("euclidean"),
    )


def write_training_set(spark: SparkSession, rows: DataFrame, t: TaxiTransform, out: str) -> None:
    """Write rows partitioned by split, with the fitted transform beside them."""
    rows.write.mode("overwrite").partitionBy("split").parquet(os.path.join(out, "rows"))
    t.save(spark, os.path.join(out, "transform"))


def read_training_set(spark: SparkSession, out: str) -> DataFrame:
    rows = spark.read.parquet(os.path.join(out, "rows"))
    return rows.select(*[F.col(c) for c in TRAINING_COLUMNS]).withColumn("split", F.col("split").cast("string"))


def build_training_set(spark: SparkSession, trips: DataFrame, out: str) -> TaxiTransform:
    t = fit_taxi_transform(trips)
    write_training_set(spark, apply_taxi_transform(trips, t), t, out)
    return t


def taxi_training_set(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Fit on train, transform all splits, write them, and return the written rows."""
    trips = read_table(spark, base, "taxi_trips")
    out = out or scratch_path(spark, "taxi_training_set")
    build_training_set(spark, trips, out)
    return read_training_set(spark, out)


def training_rows(spark: SparkSession, base: str) -> DataFrame:
    """The training-set rows without writing them (fit, then transform)."""
    trips = read_table(spark, base, "taxi_trips")
    return apply_taxi_transform(trips, fit_taxi_transform(trips))


def taxi_hash_sample(spark: SparkSession, base: str, every_n: int = 100000, phase: int = 2) -> DataFrame:
    """Repeatable one-in-N sample of valid trips by the pickup-time hash."""
    trips = read_table(spark, base, "taxi_trips")
    kept = trips.filter(all_hold(trip_rules()) & (pickup_bucket(every_n) == phase))
    return kept.select(
        "trip_id", "pickup_datetime",
        (F.col("fare_amount") + F.col("tolls_amount")).alias("fare_amount"),
        day_name(F.col("pickup_datetime"), TRAINING_DAY_NAMES).alias("dayofweek"),
        F.hour("pickup_datetime").alias("hourofday"),
        F.col("pickup_longitude").alias("pickuplon"), F.col("pickup_latitude").alias("pickuplat"),
        F.col("dropoff_longitude").alias("dropofflon"), F.col("dropoff_latitude").alias("dropofflat"),
        F.col("passenger_count").cast("double").alias("passengers"),
    )


def export_rows(trips: DataFrame) -> DataFrame:
    """Train and valid rows in the trainer's fixed column order, with a composite text key."""
    rules = [
        F.col("trip_distance") > 0, F.col("fare_amount") >= MIN_FARE,
        _between("pickup_longitude", LON_RANGE), _between("dropoff_longitude", LON_RANGE),
        _between("pickup_latitude", LAT_RANGE), _between("dropoff_latitude", LAT_RANGE),
        F.col("passenger_count") > 0,
    ]
    cond = F.lit(True)
    for r in rules:
        cond = cond & F.coalesce(r, F.lit(False))
    b = pickup_bucket(4)
    kept = trips.filter(cond & (b <= 2))
    key = F.concat_ws(",", ts_text(F.col("pickup_datetime")), *[F.col(c).cast("string") for c in
                      ["pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude"]])
    return kept.select(
        F.when(b < 2, "train").otherwise("valid").alias("split"),
        (F.col("tolls_amount") + F.col("fare_amount")).alias("fare_amount"),
        day_name(F.col("pickup_datetime"), EXPORT_DAY_NAMES).alias("dayofweek"),
        F.hour("pickup_datetime").alias("hourofday"),
        F.col("pickup_longitude").alias("pickuplon"), F.col("pickup_latitude").alias("pickuplat"),
        F.col("dropoff_longitude").alias("dropofflon"), F.col("dropoff_latitude").alias("dropofflat"),
        F.col("passenger_count").cast("double").alias("passengers"),
        key.alias("key"),
    )


def taxi_csv_export(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write one headerless CSV folder per split (columns in trainer order) and return the rows."""
    rows = export_rows(read_table(spark, base, "taxi_trips"))
    out = out or scratch_path(spark, "taxi_csv_export")
    rows.write.mode("overwrite").partitionBy("split").csv(out)
    return rows


def taxi_validation_report(spark: SparkSession, base: str) -> DataFrame:
    return reject_report(read_table(spark, base, "taxi_trips"), trip_rules())


def taxi_describe(spark: SparkSession, base: str) -> DataFrame:
    return describe(read_table(spark, base, "taxi_trips"), NUMERIC_TRIP_COLUMNS)


def taxi_approx_quantiles(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    """Per pickup hour: exact fare count and approximate fare/distance percentiles (mergeable sketches)."""
    trips = read_table(spark, base, "taxi_trips")
    g = trips.groupBy(F.hour("pickup_datetime").alias("hourofday")).agg(
        F.count("fare_amount").alias("n"),
        F.percentile_approx("fare_amount", [0.5, 0.9, 0.99], accuracy).alias("f"),
        F.percentile_approx("trip_distance", [0.5, 0.9], accuracy).alias("d"),
    )
    return g.select(
        F.col("hourofday").cast("int"), F.col("n").cast("bigint"),
        F.col("f")[0].alias("fare_p50"), F.col("f")[1].alias("fare_p90"), F.col("f")[2].alias("fare_p99"),
        F.col("d")[0].alias("dist_p50"), F.col("d")[1].alias("dist_p90"),
    )


def taxi_longest_trips_per_day(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    trips = read_table(spark, base, "taxi_trips").select(
        "trip_id", "pickup_datetime", "trip_distance", "fare_amount").dropDuplicates(["trip_id"])
    trips = trips.withColumn("pickup_date", F.to_date("pickup_datetime"))
    top = top_k_per_group(trips, ["pickup_date"], [F.desc("trip_distance"), F.asc("trip_id")], k)
    return top.select("pickup_date", F.col("rank").cast("int"), "trip_id", "trip_distance", "fare_amount")


def taxi_weekday_crosstab(spark: SparkSession, base: str) -> DataFrame:
    trips = read_table(spark, base, "taxi_trips")
    ct = crosstab_with_margins(trips, F.dayofweek("pickup_datetime"), F.col("passenger_count"),
                               "weekday", "passengers", "is_total_weekday", "is_total_passengers", "trips")
    return ct.select(F.col("weekday").cast("int"), F.col("passengers").cast("bigint"),
                     "is_total_weekday", "is_total_passengers", "trips")


def polynomial_features(a: Column, b: Column, degree: int = 6) -> Column:
    """All monomials a^(i-j) * b^j for total degree i = 0..degree, j = 0..i, as one array."""
    terms = []
    for i in range(degree + 1):
        for j in range(i + 1):
            terms.append(F.pow(a, F.lit(float(i - j))) * F.pow(b, F.lit(float(j))))
    return F.array(*terms)


def taxi_polynomial_features(spark: SparkSession, base: str, degree: int = 6) -> DataFrame:
    coords = ["pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude"]
    trips = read_table(spark, base, "taxi_trips").select("trip_id", *coords)
    cond = F.lit(True)
    for c in coords:
        cond = cond & F.col(c).isNotNull()
    trips = trips.filter(cond).dropDuplicates(["trip_id"])
    a = F.col("pickup_longitude") - F.col("dropoff_longitude")
    b = F.col("pickup_latitude") - F.col("dropoff_latitude")
    return trips.select("trip_id", polynomial_features(a, b, degree).alias("features"))


def bucketize(value: Column, bounds: list[float]) -> Column:
    """How many of the ascending ``bounds`` are at most ``value``: 0 below the first, their number from the last on."""
    return F.size(F.filter(F.array(*(F.lit(b) for b in bounds)), lambda b: b <= value))


def taxi_pickup_areas(spark: SparkSession, base: str) -> DataFrame:
    """Trips, mean fare and mean distance per square of a hundredth of a degree and hour of pickup."""
    trips = read_table(spark, base, "taxi_trips").filter("trip_distance > 0 and fare_amount > 0").select(
        "trip_id", "pickup_latitude", "pickup_longitude", "pickup_datetime", "fare_amount", "trip_distance").dropDuplicates(["trip_id"])
    north, west = ([round(first + i / 100, 2) for i in range(31)] for first in (40.6, -74.1))
    return trips.groupBy(bucketize(F.col("pickup_latitude"), north).alias("lat_bucket"),
                         bucketize(F.col("pickup_longitude"), west).alias("lon_bucket"), F.hour("pickup_datetime").alias("hour")).agg(
        F.count(F.lit(1)).alias("trips"), F.avg("fare_amount").alias("mean_fare"), F.avg("trip_distance").alias("mean_distance"))
