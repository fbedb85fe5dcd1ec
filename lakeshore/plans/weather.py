"""Weather reports over the lake: rollups, windows, gaps, spells and checks.

Dates come from the free-text ``time`` key: day layouts (yyyy-mm-dd,
dd-mm-yyyy, yyyy/mm/dd) and, where a report says so, hourly times (their day).
Windowed reports first aggregate to one row per table and day, so a window
partition is bounded by the number of calendar days of a table, not its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.functions.dates import HOURLY_PATTERN, daily_date, reading_date
from lakeshore.operators.keyed_loads import TABLE_KEY
from lakeshore.plans.lake import lake_of

VALUES = ["tavg", "tmin", "tmax", "prcp"]


def _rows(spark: SparkSession, folder: str) -> DataFrame:
    return lake_of(spark, folder).rows.select(*TABLE_KEY, "time", *VALUES, "load_id", "line_no")


def _day_number(date_col):
    return F.unix_date(date_col)


def hourly_daily_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly readings rolled up to one row per table and day."""
    rows = _rows(spark, folder).where(F.col("time").rlike(HOURLY_PATTERN))
    rows = rows.withColumn("date", reading_date(F.col("time"))).where(F.col("date").isNotNull())
    return rows.groupBy(*TABLE_KEY, "date").agg(
        F.count_distinct("time").alias("hours"),
        F.avg("tavg").alias("tavg"),
        F.min("tmin").alias("tmin"),
        F.max("tmax").alias("tmax"),
        F.sum("prcp").alias("prcp"),
    )


def monthly_summary(rows: DataFrame) -> DataFrame:
    dated = rows.withColumn("date", reading_date(F.col("time"))).where(F.col("date").isNotNull())
    return dated.groupBy(*TABLE_KEY, F.trunc("date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("tavg").alias("avg_tavg"),
        F.min("tmin").alias("min_tmin"),
        F.max("tmax").alias("max_tmax"),
        F.sum("prcp").alias("total_prcp"),
        F.count_distinct(F.when(F.col("prcp") > 0, F.col("date"))).alias("rain_days"),
    )


def monthly_weather_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per table and calendar month: readings, mean/lowest/highest
    temperatures, total rain and rainy days."""
    return monthly_summary(_rows(spark, folder))


def year_over_year_monthly_tavg(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly mean temperature beside the same month one year earlier."""
    m = monthly_summary(_rows(spark, folder)).where(F.col("avg_tavg").isNotNull())
    m = m.select(*TABLE_KEY, "month", "avg_tavg")
    prior = m.select(
        *TABLE_KEY, F.add_months("month", 12).alias("month"), F.col("avg_tavg").alias("prior_avg_tavg")
    )
    out = m.join(prior, [*TABLE_KEY, "month"], "left")
    return out.select(
        *TABLE_KEY, "month", "avg_tavg", "prior_avg_tavg",
        (F.col("avg_tavg") - F.col("prior_avg_tavg")).alias("change"),
    )


def _daily_means(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    rows = _rows(spark, folder).withColumn("date", daily_date(F.col("time"))).where(F.col("date").isNotNull())
    return rows.groupBy(*TABLE_KEY, "date").agg(*[F.avg(c).alias(c) for c in columns])


def rolling_seven_day_tavg(spark: SparkSession, folder: str) -> DataFrame:
    """Seven-calendar-day trailing mean of the daily mean temperature."""
    days = _daily_means(spark, folder, ["tavg"]).withColumnRenamed("tavg", "day_tavg")
    w = Window.partitionBy(*TABLE_KEY).orderBy(_day_number(F.col("date"))).rangeBetween(-6, 0)
    return days.select(*TABLE_KEY, "date", "day_tavg", F.avg("day_tavg").over(w).alias("avg7"))


def fill_forward_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Every calendar day between a table's first and last daily reading, with
    the last known temperatures carried forward."""
    cols = ["tavg", "tmin", "tmax"]
    days = _daily_means(spark, folder, cols)
    span = days.groupBy(*TABLE_KEY).agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    calendar = span.select(*TABLE_KEY, F.explode(F.sequence("lo", "hi")).alias("date"))
    full = calendar.join(days.withColumn("present", F.lit(True)), [*TABLE_KEY, "date"], "left")
    w = Window.partitionBy(*TABLE_KEY).orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return full.select(
        *TABLE_KEY, "date",
        *[F.last(c, ignorenulls=True).over(w).alias(c) for c in cols],
        F.col("present").isNull().alias("filled"),
    )


def hottest_days_top_k(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Each table's k hottest readings by maximum temperature.

    The rank filter lets Spark cut each partition to k rows per table before
    the shuffle, so a large table never reaches one task whole.
    """
    rows = _rows(spark, folder).where(F.col("tmax").isNotNull())
    w = Window.partitionBy(*TABLE_KEY).orderBy(
        F.col("tmax").desc(), F.col("time").asc(), F.col("tavg").desc_nulls_last()
    )
    ranked = rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(*TABLE_KEY, F.col("rank").cast("int").alias("rank"), "time", "tmax", "tavg")


def _dates(spark: SparkSession, folder: str) -> DataFrame:
    return _rows(spark, folder).withColumn("date", reading_date(F.col("time"))).where(F.col("date").isNotNull())


def detect_date_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of consecutive missing days between a table's first and last date."""
    dates = _dates(spark, folder).select(*TABLE_KEY, "date").distinct()
    w = Window.partitionBy(*TABLE_KEY).orderBy("date")
    stepped = dates.withColumn("prev", F.lag("date").over(w))
    gaps = stepped.where(F.datediff("date", "prev") > 1)
    return gaps.select(
        *TABLE_KEY,
        F.date_add("prev", 1).alias("gap_start"),
        F.date_sub("date", 1).alias("gap_end"),
        (F.datediff("date", "prev") - 1).cast("int").alias("days"),
    )


def wet_spell_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Longest run of consecutive rainy days per table and its number of
    rainy spells (gaps-and-islands over distinct rainy dates)."""
    rainy = _dates(spark, folder).where(F.col("prcp") > 0).select(*TABLE_KEY, "date").distinct()
    w = Window.partitionBy(*TABLE_KEY).orderBy("date")
    islands = rainy.withColumn("island", F.date_sub("date", F.row_number().over(w).cast("int")))
    spells = islands.groupBy(*TABLE_KEY, "island").agg(
        F.min("date").alias("start"), F.count(F.lit(1)).cast("int").alias("days")
    )
    return spells.groupBy(*TABLE_KEY).agg(
        F.max("days").alias("longest_days"),
        F.min_by("start", F.struct(-F.col("days"), F.col("start"))).alias("spell_start"),
        F.count(F.lit(1)).alias("spells"),
    )


def table_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Per table: latest reading date, last successful load and files loaded."""
    lake = lake_of(spark, folder)
    latest = _dates(spark, folder).groupBy(*TABLE_KEY).agg(F.max("date").alias("latest_date"))
    t = lake.tables.select(*TABLE_KEY, "last_loaded_at", "files_loaded")
    out = t.join(latest, TABLE_KEY, "left")
    return out.select(*TABLE_KEY, "latest_date", "last_loaded_at", F.col("files_loaded").cast("bigint"))


def shadow_duplicate_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Days stored under two or more time spellings in one table."""
    rows = _rows(spark, folder).withColumn("date", daily_date(F.col("time"))).where(F.col("date").isNotNull())
    per_day = rows.groupBy(*TABLE_KEY, "date").agg(
        F.count_distinct("time").alias("spellings"), F.count(F.lit(1)).alias("rows")
    )
    return per_day.where(F.col("spellings") >= 2)


def duplicate_times_in_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Times held by several rows of a table, with their distinct value tuples."""
    rows = _rows(spark, folder)
    per_time = rows.groupBy(*TABLE_KEY, "time").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(F.struct(*VALUES)).alias("distinct_values"),
    )
    return per_time.where(F.col("copies") >= 2)


def check_temperature_order(spark: SparkSession, folder: str) -> DataFrame:
    """Readings whose min/mean/max are out of order or whose rain is negative,
    one row per broken rule."""
    rules = F.array(
        F.when(F.col("tmin") > F.col("tavg"), F.lit("min_above_avg")),
        F.when(F.col("tavg") > F.col("tmax"), F.lit("avg_above_max")),
        F.when(F.col("tmin") > F.col("tmax"), F.lit("min_above_max")),
        F.when(F.col("prcp") < 0, F.lit("negative_prcp")),
    )
    rows = _rows(spark, folder).withColumn("rule", F.explode(F.filter(rules, lambda r: r.isNotNull())))
    return rows.select(*TABLE_KEY, "time", "rule", *VALUES)


def impute_missing_tavg(spark: SparkSession, folder: str) -> DataFrame:
    """Missing mean temperatures from a per-dataset least-squares fit
    ``tavg = a + b tmin + c tmax`` on complete rows.

    The fit needs only nine sums per dataset, gathered in one aggregation with
    partial aggregation, then solved in closed form. Datasets whose centred
    design matrix is singular (no unique fit) give no rows.
    """
    rows = _rows(spark, folder)
    train = rows.where(F.col("tavg").isNotNull() & F.col("tmin").isNotNull() & F.col("tmax").isNotNull())
    x1, x2, y = F.col("tmin"), F.col("tmax"), F.col("tavg")
    s = train.groupBy("dataset").agg(
        F.count(F.lit(1)).cast("double").alias("n"),
        F.sum(x1).alias("s1"), F.sum(x2).alias("s2"), F.sum(y).alias("sy"),
        F.sum(x1 * x1).alias("s11"), F.sum(x2 * x2).alias("s22"), F.sum(x1 * x2).alias("s12"),
        F.sum(x1 * y).alias("s1y"), F.sum(x2 * y).alias("s2y"),
    )
    n = F.col("n")
    c11 = F.col("s11") - F.col("s1") * F.col("s1") / n
    c22 = F.col("s22") - F.col("s2") * F.col("s2") / n
    c12 = F.col("s12") - F.col("s1") * F.col("s2") / n
    c1y = F.col("s1y") - F.col("s1") * F.col("sy") / n
    c2y = F.col("s2y") - F.col("s2") * F.col("sy") / n
    det = c11 * c22 - c12 * c12
    fit = s.select(
        "dataset", n.alias("n"), det.alias("det"), c11.alias("c11"), c22.alias("c22"),
        ((c1y * c22 - c2y * c12) / det).alias("b"),
        ((c2y * c11 - c1y * c12) / det).alias("c"),
        (F.col("s1") / n).alias("m1"), (F.col("s2") / n).alias("m2"), (F.col("sy") / n).alias("my"),
    )
    unique = (F.col("n") >= 3) & (F.col("c11") > 0) & (F.col("c22") > 0) & (
        F.col("det") > F.lit(1e-9) * F.col("c11") * F.col("c22")
    )
    fit = fit.where(unique).select(
        "dataset", "b", "c", (F.col("my") - F.col("b") * F.col("m1") - F.col("c") * F.col("m2")).alias("a")
    )
    missing = rows.where(F.col("tavg").isNull() & F.col("tmin").isNotNull() & F.col("tmax").isNotNull())
    out = missing.join(fit, "dataset")
    return out.select(
        *TABLE_KEY, "time", "tmin", "tmax",
        (F.col("a") + F.col("b") * F.col("tmin") + F.col("c") * F.col("tmax")).alias("tavg_imputed"),
    )


def station_climate_normals(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean and sample standard deviation of the temperatures of each table and
    calendar month, all years together."""
    normals = [
        stat(c).alias(f"{c}_{name}")
        for c in ("tavg", "tmin", "tmax")
        for name, stat in (("count", F.count), ("mean", F.avg), ("sd", F.stddev_samp))
    ]
    return _dates(spark, folder).groupBy(*TABLE_KEY, F.month("date").alias("month")).agg(*normals)


def detect_reading_anomalies(spark: SparkSession, folder: str, threshold: float = 3.5) -> DataFrame:
    """Readings far from their station's seasonal pattern.

    The pattern is each table's mean and standard deviation of ``tavg`` per
    calendar month, learned from all of its dated readings. A reading scores
    ``z = (tavg - mean) / std``; it is flagged when ``|z|`` exceeds the
    threshold. Readings of months with fewer than 10 readings or no spread have a
    null score and are not flagged.
    """
    rows = _dates(spark, folder).where(F.col("tavg").isNotNull()).withColumn("moy", F.month("date"))
    pattern = rows.groupBy(*TABLE_KEY, "moy").agg(
        F.avg("tavg").alias("expected"), F.stddev_samp("tavg").alias("spread"), F.count(F.lit(1)).alias("n")
    ).where((F.col("n") >= 10) & (F.col("spread") > 0))
    scored = rows.join(pattern, [*TABLE_KEY, "moy"], "left").withColumn(
        "z_score", (F.col("tavg") - F.col("expected")) / F.col("spread")
    )
    return scored.select(
        *TABLE_KEY, "time", "date", "tavg", "expected", "spread", "z_score",
        F.coalesce(F.abs("z_score") > threshold, F.lit(False)).alias("anomaly"),
    )
