"""Forecasts of daily series: training sets, horizons, least squares and random forests.

A training set has one row per ``(series, date)`` with the mean price and ``t``, the 0-based
position of the date within its series. Forecast dates are consecutive calendar days after
the last observation, while ``t`` keeps counting observations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricevault.operators.analytics import mean_price

# Forecast targets: series name, entity type and entity code (None matches any code).
# Names are the display names of the series (metals in Russian: gold, silver, platinum, palladium).
TARGETS = (
    ("USD/RUB", "currency", "USD"),
    ("EUR/RUB", "currency", "EUR"),
    ("CNY/RUB", "currency", "CNY"),
    ("Золото", "metal", "gold"),
    ("Серебро", "metal", "silver"),
    ("Платина", "metal", "platinum"),
    ("Палладий", "metal", "palladium"),
    ("Brent", "brent", None),
)


def training_set(prices: DataFrame, targets: Sequence[tuple] = TARGETS) -> DataFrame:
    """``(series, date, t, price)``: each target's daily mean of non-null prices, indexed.

    For Brent (any code) the daily mean over sources is the blend, leading zeros included.
    Dates without a non-null price are dropped before indexing.
    """
    spark = prices.sparkSession
    tgt = spark.createDataFrame(list(targets), "series string, t_type string, t_code string")
    matched = prices.join(
        F.broadcast(tgt),
        (F.col("entity_type") == F.col("t_type"))
        & (F.col("t_code").isNull() | (F.col("entity_code") == F.col("t_code"))),
    )
    daily = (matched.groupBy("series", "date").agg(mean_price().alias("price"))
             .filter(F.col("price").isNotNull()))
    w = Window.partitionBy("series").orderBy("date")
    return daily.select("series", "date", (F.row_number().over(w) - 1).cast("int").alias("t"), "price")


def horizon(train: DataFrame, h: int = 14) -> DataFrame:
    """``(series, step, t, date)`` for steps 1..h after each series' last observation."""
    if not 1 <= h:
        raise ValueError("horizon must be at least one step")
    ends = train.groupBy("series").agg(F.count("*").alias("n"), F.max("date").alias("last"))
    return ends.select(
        "series", "n", "last", F.explode(F.sequence(F.lit(1), F.lit(h))).alias("step")
    ).select("series", F.col("step").cast("int").alias("step"),
             (F.col("n") - 1 + F.col("step")).cast("int").alias("t"),
             F.date_add("last", F.col("step")).alias("date"))


def linear_fit(train: DataFrame) -> DataFrame:
    """Least-squares slope and intercept of price on t per series.

    A single observation gives slope 0 and that price as intercept.
    """
    return train.groupBy("series").agg(
        F.coalesce(F.regr_slope("price", "t"), F.lit(0.0)).alias("slope"),
        F.coalesce(F.regr_intercept("price", "t"), F.avg("price")).alias("intercept"),
    )


def linear_forecast(train: DataFrame, h: int = 14) -> DataFrame:
    """``(series, date, forecast)`` of the least-squares line on the horizon."""
    fit = linear_fit(train)
    return horizon(train, h).join(fit, "series").select(
        "series", "date", (F.col("intercept") + F.col("slope") * F.col("t")).alias("forecast"))


def forest_expected(train: DataFrame, h: int = 14) -> DataFrame:
    """The value a large forest of fully grown trees on ``t`` converges to beyond the data.

    Every future ``t`` lies past every split, so a deep tree predicts the price of the
    latest row of its bootstrap sample; row ``t`` of ``n`` is that row with probability
    ``((t+1)/n)^n - (t/n)^n``. The forecast is the same for every step.
    """
    n = F.col("n").cast("double")
    weight = F.pow((F.col("t") + 1) / n, n) - F.pow(F.col("t") / n, n)
    counted = train.withColumn("n", F.count("*").over(Window.partitionBy("series")))
    value = counted.groupBy("series").agg(F.sum(F.col("price") * weight).alias("value"))
    return horizon(train, h).join(value, "series").select("series", "date", F.col("value").alias("forecast"))


def forest_forecast(train: DataFrame, series: Sequence[str], h: int = 14, num_trees: int = 300,
                    seed: int = 42, max_depth: int = 12) -> DataFrame:
    """Random-forest regression of price on ``t`` alone for each chosen series.

    Trees are grown on bootstrap samples with MLlib; bins cover every observation so the
    deepest splits separate the latest rows. One model per chosen series.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import RandomForestRegressor

    assembler = VectorAssembler(inputCols=["t"], outputCol="features")
    future = horizon(train, h)
    result = None
    for name in series:
        rows = train.filter(F.col("series") == name)
        n = rows.count()
        if n == 0:
            continue
        model = RandomForestRegressor(
            labelCol="price", featuresCol="features", numTrees=num_trees, maxDepth=max_depth,
            maxBins=max(32, n), featureSubsetStrategy="all", subsamplingRate=1.0,
            bootstrap=True, seed=seed, minInstancesPerNode=1,
        ).fit(assembler.transform(rows.withColumn("t", F.col("t").cast("double"))))
        pred = model.transform(assembler.transform(
            future.filter(F.col("series") == name).withColumn("t", F.col("t").cast("double"))))
        part = pred.select("series", "date", F.col("prediction").alias("forecast"))
        result = part if result is None else result.unionByName(part)
    if result is None:
        return train.sparkSession.createDataFrame([], "series string, date date, forecast double")
    return result


def actual_and_forecast(train: DataFrame, forecast: DataFrame) -> DataFrame:
    """History and forecast of each series as one series tagged by ``kind``."""
    return (train.select("series", F.lit("actual").alias("kind"), "date", F.col("price").alias("value"))
            .unionByName(forecast.select("series", F.lit("forecast").alias("kind"), "date",
                                         F.col("forecast").alias("value"))))
