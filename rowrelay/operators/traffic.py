"""Topic traffic metrics: volume, latency and key distribution.

Records are first aggregated by hour, by day or into sketches, so later stages scale with the time range, not row count.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowrelay.functions.bitmaps import pack_bits, word_index
from rowrelay.functions.changes import WRITE_OPS
from rowrelay.functions.clock import hour_number, hour_start, is_weekend, utc_date
from rowrelay.model import TOPIC_PARTITION_COLUMNS
from rowrelay.operators.envelopes import deduplicate_records, filter_operation

# 2 ** 14 HyperLogLog registers give a standard error of about 0.8 percent on distinct counts.
_HLL_BITS = 14
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
# A frequent-items sketch tracking n keys overcounts a key by less than _SKETCH_ERROR / n of all records.
_SKETCH_ERROR = 3
_TRACKED_KEYS = range(4_096, 1_000_001)


def capture_latency(changes: DataFrame) -> DataFrame:
    """Compute hourly commit-to-connector (`capture`) and commit-to-topic (`total`) latency."""
    timestamped = filter_operation(changes, *WRITE_OPS).filter(
        "source.ts_ms IS NOT NULL AND ts_ms IS NOT NULL"
    )
    latencies = deduplicate_records(
        timestamped,
        hour_start(hour_number("msg_ts")).alias("hour_start"),
        F.expr("ts_ms - source.ts_ms AS capture_ms"),
        _total_delay().alias("total_ms"),
    )
    return latencies.groupBy("hour_start").agg(
        F.count("*").alias("changes"),
        F.avg("capture_ms").alias("mean_capture_ms"),
        F.avg("total_ms").alias("mean_total_ms"),
        F.max("total_ms").alias("max_total_ms"),
        F.count_if(F.col("capture_ms") < 0).alias("clock_skewed"),
    )


def latency_quantiles(changes: DataFrame, quantiles: Mapping[str, float]) -> DataFrame:
    """Estimate daily quantiles of commit-to-topic latency. The input is not deduplicated."""
    timestamped = filter_operation(changes, *WRITE_OPS).filter(
        "source.ts_ms IS NOT NULL"
    )
    estimates = F.percentile_approx(
        _total_delay(), list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return timestamped.groupBy(utc_date("msg_ts").alias("msg_date")).agg(
        F.count("*").alias("changes"),
        *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
    )


def estimate_changed_keys(records: DataFrame) -> DataFrame:
    """Estimate distinct keys per topic and day, and merge the daily sketches for a rolling 7-day estimate."""
    keyed_records = records.filter("msg_key IS NOT NULL")
    daily_sketches = keyed_records.groupBy(
        "topic", utc_date("msg_ts").alias("day")
    ).agg(F.hll_sketch_agg(F.xxhash64("msg_key"), _HLL_BITS).alias("sketch"))
    exploded = daily_sketches.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(6)))
    )
    estimates = exploded.groupBy(
        "topic", F.date_add("day", "age").alias("msg_date")
    ).agg(
        F.max(F.when(F.col("age") == 0, F.hll_sketch_estimate("sketch"))).alias(
            "day_keys"
        ),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("week_keys"),
    )
    return estimates.filter("day_keys IS NOT NULL")


def find_hot_keys(records: DataFrame, share: float = 0.01) -> DataFrame:
    """Find keys with at least `share` of a topic's keyed records, using a single-pass frequent-items sketch.

    The sketch never undercounts, so there are no false negatives. False positives are possible, but not below
    `share / 2`. Smaller shares need larger sketches; a share that would exceed Spark's size limit raises ValueError.
    """
    min_share = 2 * _SKETCH_ERROR / _TRACKED_KEYS[-1]
    if not min_share <= share <= 1:
        raise ValueError(
            f"the share must be from {min_share} to 1; count the keys exactly for a smaller one"
        )
    top_k = int(2 / share)
    max_tracked = max(_TRACKED_KEYS[0], int(2 * _SKETCH_ERROR / share))
    top_keys = (
        records.filter("msg_key IS NOT NULL")
        .groupBy("topic")
        .agg(
            F.count("*").alias("total"),
            F.expr(f"approx_top_k(hex(msg_key), {top_k}, {max_tracked}) AS top"),
        )
    )
    estimates = top_keys.selectExpr(
        "topic", "total", "inline(top) AS (key_hex, est_records)"
    )
    return estimates.filter(F.col("est_records") / F.col("total") >= share).drop(
        "total"
    )


def hourly_volume(records: DataFrame) -> DataFrame:
    """Return deduplicated record counts as `(topic, hour, records)`, omitting empty hours."""
    grouped = records.groupBy(
        *TOPIC_PARTITION_COLUMNS,
        hour_number("msg_ts").alias("hour"),
        word_index("offset_no"),
    )
    counts = grouped.agg(F.bit_count(pack_bits("offset_no")).alias("records"))
    return counts.groupBy("topic", "hour").agg(F.sum("records").alias("records"))


def detect_volume_anomalies(records: DataFrame, tolerance: float = 5.0) -> DataFrame:
    """Classify hourly volume, including empty hours, using the seasonal median and median absolute deviation.

    The baseline is computed per topic, hour of day and day type (weekday or weekend).
    """
    next_hour = F.lead("hour").over(Window.partitionBy("topic").orderBy("hour"))
    hour_ranges = hourly_volume(records).withColumn(
        "until", F.coalesce(next_hour - 1, "hour")
    )
    hours = hour_ranges.selectExpr(
        "topic", "records", "posexplode(sequence(hour, until)) AS (idle, hour)"
    )
    seasonal_window = Window.partitionBy("topic", *_seasonality_keys())
    deviation = F.col("records") - F.col("typical")
    threshold = F.greatest("spread", F.lit(1.0)) * tolerance
    label = (
        F.when(deviation > threshold, "high")
        .when(-deviation > threshold, "low")
        .otherwise("normal")
        .alias("verdict")
    )
    return (
        hours.withColumn("records", F.expr("if(idle = 0, records, 0)"))
        .withColumn("typical", F.median("records").over(seasonal_window))
        .withColumn("spread", F.median(F.abs(deviation)).over(seasonal_window))
        .select(
            "topic",
            hour_start(F.col("hour")).alias("hour_start"),
            "records",
            "typical",
            "spread",
            label,
        )
    )


def forecast_volume(
    records: DataFrame, first_hour: int, training_hours: int, forecast_hours: int
) -> DataFrame:
    """Forecast hourly volume per topic after a training period, alongside the `actual` counts where available.

    The forecast is the median training count for the same hour of day and day type. The median minimizes
    absolute error and is robust to outliers from bulk edits and outages in the training period.
    """
    split_hour = first_hour + training_hours
    end_hour = first_hour + training_hours + forecast_hours
    records_since_start = records.filter(
        F.col("msg_ts") >= hour_start(F.lit(first_hour).cast("long"))
    )
    volume = hourly_volume(
        records_since_start.filter(
            F.col("msg_ts") < hour_start(F.lit(end_hour).cast("long"))
        )
    )
    topic_counts = volume.groupBy("topic").agg(
        F.min("hour").alias("first"),
        F.map_from_entries(F.collect_list(F.struct("hour", "records"))).alias("counts"),
    )
    hours = topic_counts.filter(F.col("first") < split_hour).selectExpr(
        "topic", "counts", f"explode(sequence({first_hour}L, {end_hour - 1}L)) AS hour"
    )
    hours = hours.selectExpr(
        "topic", "hour", "coalesce(try_element_at(counts, hour), 0) AS actual"
    )
    forecast = F.median(F.when(F.col("hour") < split_hour, F.col("actual"))).over(
        Window.partitionBy("topic", *_seasonality_keys())
    )
    predictions = hours.withColumn("forecast", forecast).filter(
        F.col("hour") >= split_hour
    )
    return predictions.select(
        "topic", hour_start(F.col("hour")).alias("hour_start"), "forecast", "actual"
    )


def _total_delay() -> Column:
    return F.unix_millis("msg_ts") - F.col("source.ts_ms")


def _seasonality_keys() -> list[Column]:
    return [F.pmod("hour", F.lit(24)), is_weekend(F.col("hour"))]
