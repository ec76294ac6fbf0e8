"""How far each forecast model would have missed in the past."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricevault.operators.forecast import forest_expected, horizon, linear_forecast

# Models in the order in which they win ties.
MODELS = ("last", "linear", "forest")
TIE = 1e-9

# In a forest's expected value a price k observations old weighs at most exp(1 - k), which is zero
# in double precision beyond this age.
FOREST_MEMORY = 750


def backtest(train: DataFrame, h: int = 14) -> DataFrame:
    """``series, model, step, n_origins, mae, rmse`` over every past origin with ``h`` rows before and after.

    At an origin the models see only earlier rows: ``linear`` is their least-squares line,
    ``forest`` the expected value of a large forest of deep trees, ``last`` the latest price.
    Step ``i`` is the ``i``-th next observation.
    """
    if h < 1:
        raise ValueError("horizon must be at least one step")
    order = Window.partitionBy("series").orderBy("t")
    past = order.rowsBetween(Window.unboundedPreceding, -1)
    n = F.col("t").cast("double")
    weight = lambda t: F.pow((t + 1) / n, n) - F.pow(t / n, n)
    seen = train.select(
        "series", "t",
        F.coalesce(F.regr_slope("price", "t").over(past), F.lit(0.0)).alias("slope"),
        F.coalesce(F.regr_intercept("price", "t").over(past), F.avg("price").over(past)).alias("intercept"),
        F.lag("price").over(order).alias("last"),
        F.collect_list(F.struct("t", "price")).over(order.rowsBetween(-FOREST_MEMORY, -1)).alias("recent"),
        F.collect_list("price").over(order.rowsBetween(0, h - 1)).alias("ahead"),
    ).filter((F.col("t") >= h) & (F.size("ahead") == h))
    forest = F.aggregate("recent", F.lit(0.0), lambda total, row: total + row["price"] * weight(row["t"]))
    steps = seen.withColumn("forest", forest).select("*", F.posexplode("ahead").alias("pos", "price"))
    forecasts = {"linear": F.col("intercept") + F.col("slope") * (F.col("t") + F.col("pos")),
                 "forest": F.col("forest"), "last": F.col("last")}
    missed = F.explode(F.array(*[F.struct(F.lit(m).alias("model"), (f - F.col("price")).alias("miss")) for m, f in forecasts.items()]))
    mae = F.avg(F.abs("m.miss"))
    return (steps.select("series", (F.col("pos") + 1).cast("int").alias("step"), missed.alias("m"))
            .groupBy("series", "m.model", "step")
            .agg(F.count("*").alias("n_origins"), mae.alias("mae"),
                 F.greatest(mae, F.sqrt(F.avg(F.col("m.miss") * F.col("m.miss")))).alias("rmse")))


def best_forecasts(train: DataFrame, h: int = 14) -> DataFrame:
    """``series, step, date, model, forecast, expected_error``: each step by the model that erred least there in the past.

    ``expected_error`` is that model's mean absolute error at the step. A series too short for a backtest gets its last price
    and no expected error.
    """
    place = F.array_position(F.array(*[F.lit(m) for m in MODELS]), F.col("model"))
    least = F.min("mae").over(Window.partitionBy("series", "step"))
    chosen = (backtest(train, h).withColumn("least", least).filter(F.col("mae") <= F.col("least") + TIE)
              .groupBy("series", "step").agg(F.min_by(F.struct("model", "mae"), place).alias("best")))
    last = train.groupBy("series").agg(F.max_by("price", "t").alias("last"))
    named = lambda forecast, name: forecast.select("series", "date", F.col("forecast").alias(name))
    model = F.coalesce("best.model", F.lit("last"))
    value = F.when(model == "linear", F.col("linear")).when(model == "forest", F.col("forest")).otherwise(F.col("last"))
    return (horizon(train, h).join(chosen, ["series", "step"], "left").join(last, "series")
            .join(named(linear_forecast(train, h), "linear"), ["series", "date"]).join(named(forest_expected(train, h), "forest"), ["series", "date"])
            .select("series", "step", "date", model.alias("model"), value.alias("forecast"), F.col("best.mae").alias("expected_error")))
