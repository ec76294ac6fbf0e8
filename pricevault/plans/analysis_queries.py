"""Named analysis and forecast queries over the prices of the whole lake.

Each takes ``(spark, root)``. The prices come from the mart published under ``root``, if there
is one, and never touch the lake then. Otherwise they are built from ``<root>/lake_files.parquet``
through the vault and mart layers, which runs Spark jobs while the query is being planned.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pricevault.operators import analytics as an
from pricevault.operators import forecast as fc
from pricevault.operators.backtest import backtest, best_forecasts
from pricevault.operators.conversion import converted_prices
from pricevault.operators.factors import rate_factors
from pricevault.operators.levels import price_breaks, price_patterns
from pricevault.operators.mart import prices
from pricevault.operators.outliers import flag_outliers, observed_prices
from pricevault.operators.seasonal import seasonal_forecast
from pricevault.plans.jobs import read_mart
from pricevault.plans.model_queries import layers
from pricevault.session import fresh_location
from pricevault.sinks.tables import current_version, write_versioned

DEFAULT_INSTRUMENT = ("currency", "USD")


def _mart(spark, root):
    """The fact and its dimensions: the published ones, else built from the lake."""
    if current_version(spark, f"{root}/mart/fact_market") is not None:
        stored = read_mart(spark, root)
        return stored["fact_market"], stored
    built = layers(spark, root, pinned=True)
    return built.fact, built.dimensions


def _prices(spark, root):
    """The dated prices; built ones are checkpointed, as analyses read them several times."""
    fact, dimensions = _mart(spark, root)
    found = prices(fact, dimensions["dim_date"])
    return found if current_version(spark, f"{root}/mart/fact_market") is not None else found.checkpoint(eager=True)


def _dated_fact(spark, root):
    fact, dimensions = _mart(spark, root)
    return fact.join(dimensions["dim_date"], "date_hkey")


def filter_instrument(spark, root, entity_type=DEFAULT_INSTRUMENT[0], entity_code=DEFAULT_INSTRUMENT[1]):
    return an.filter_instrument(_prices(spark, root), entity_type, entity_code)


def filter_date_window(spark, root, as_of=None, a=14, b=1):
    """Rows of the window; without ``as_of`` the day after the newest price date is used."""
    rows = _prices(spark, root)
    if as_of is not None:
        return an.filter_date_window(rows, as_of, a, b)
    newest = rows.agg(F.max("date")).first()[0]
    if newest is None:
        return rows
    return an.filter_date_window(rows, newest + dt.timedelta(days=1), a, b)


def filter_complete_dates(spark, root):
    return an.complete_dates(_prices(spark, root))


def agg_daily_price(spark, root, entity_type=DEFAULT_INSTRUMENT[0], entity_code=DEFAULT_INSTRUMENT[1]):
    return an.daily_price(an.filter_instrument(_prices(spark, root), entity_type, entity_code))


def agg_brent_blend(spark, root):
    return an.brent_blend(_prices(spark, root))


def col_lookup_labels(spark, root, labels=None):
    return an.metal_labels(_prices(spark, root), labels)


def agg_metal_mean(spark, root, labels=None):
    return an.metal_mean(an.metal_labels(_prices(spark, root), labels))


def agg_metal_daily(spark, root, labels=None):
    return an.metal_mean(an.metal_labels(_prices(spark, root), labels), by_date=True)


def agg_pivot_prices(spark, root):
    return an.pivot_long(_prices(spark, root))


def agg_corr_matrix(spark, root):
    return an.corr_matrix(_prices(spark, root))


def agg_instrument_list(spark, root):
    _, dims = _mart(spark, root)
    return an.instrument_list(dims["dim_currency"], dims["dim_brent"])


def sort_price_table(spark, root, entity_type=DEFAULT_INSTRUMENT[0], entity_code=DEFAULT_INSTRUMENT[1]):
    return an.price_table(agg_daily_price(spark, root, entity_type, entity_code))


def win_time_index(spark, root):
    daily = an.daily_price(_prices(spark, root), keys=("entity_type", "entity_code"))
    return an.time_index(daily.filter(F.col("avg_price").isNotNull()), ("entity_type", "entity_code")).select(
        "entity_type", "entity_code", "date", "t")


def brent_vs_usd(spark, root):
    """Daily blended Brent price against the USD rate on the dates both have."""
    rows = _prices(spark, root)
    blend = an.brent_blend(rows)
    usd = an.daily_price(an.filter_instrument(rows, "currency", "USD"))
    return blend.join(usd, "date").select(
        "date", F.col("blend").alias("price_brent"), F.col("avg_price").alias("price_usd"))


def forecast_training_set(spark, root):
    return fc.training_set(_prices(spark, root))


def forecast_horizon(spark, root, h=14):
    return fc.horizon(fc.training_set(_prices(spark, root)), h)


def forecast_linear(spark, root, h=14):
    return fc.linear_forecast(fc.training_set(_prices(spark, root)), h)


def forecast_forest_expected(spark, root, h=14):
    return fc.forest_expected(fc.training_set(_prices(spark, root)), h)


def forecast_forest(spark, root, series=("USD/RUB",), h=14, seed=42):
    return fc.forest_forecast(fc.training_set(_prices(spark, root)), series, h, seed=seed)


def union_actual_forecast(spark, root, h=14):
    train = fc.training_set(_prices(spark, root))
    return fc.actual_and_forecast(train, fc.linear_forecast(train, h))


def agg_price_returns(spark, root):
    return an.price_returns(_prices(spark, root))


def agg_price_volatility(spark, root, days=30):
    return an.price_volatility(_prices(spark, root), days)


def fit_rate_factors(spark, root):
    return rate_factors(_prices(spark, root))


def backtest_forecasts(spark, root, h=14):
    return backtest(fc.training_set(_prices(spark, root)), h)


def forecast_seasonal(spark, root, h=14):
    return seasonal_forecast(fc.training_set(_prices(spark, root)), h)


def agg_rolling_mean(spark, root):
    return an.rolling_means(_prices(spark, root))


def join_currency_cross_rate(spark, root, base=None, quote="USD"):
    return an.cross_rates(_dated_fact(spark, root), base, quote)


def convert_commodity_prices(spark, root, currency=None):
    """Metals and Brent in roubles and every other currency, or in ``currency`` alone."""
    return converted_prices(_dated_fact(spark, root), currency)


def flag_price_outliers(spark, root):
    """The vault's prices that leave the band of their recent moves, before they are published."""
    return flag_outliers(observed_prices(layers(spark, root, pinned=True).vault).checkpoint())


def detect_price_breaks(spark, root):
    return price_breaks(_prices(spark, root))


def match_price_patterns(spark, root):
    return price_patterns(_prices(spark, root))


def summarize_price_cube(spark, root):
    return an.price_cube(_prices(spark, root))


def publish_best_forecasts(spark, root, h=14, out=None):
    """Writes the forecast of the best past model for each series and step as a new version, and reads it back."""
    out = out or fresh_location(spark, "best_forecasts")
    version = write_versioned(best_forecasts(fc.training_set(_prices(spark, root)).checkpoint(), h), out)
    return spark.read.parquet(f"{out}/v={version}")


def sink_forecast_export(spark, root, out=None, h=14):
    """Writes the linear forecasts of every target as CSV with a header and reads it back."""
    out = out or fresh_location(spark, "forecast_export")
    fcst = forecast_linear(spark, root, h)
    (fcst.select("series", F.date_format("date", "yyyy-MM-dd").alias("date"),
                 F.format_string("%.10f", "forecast").alias("forecast"))
     .write.mode("errorifexists").option("header", "true").csv(out))
    back = spark.read.option("header", "true").schema("series string, date string, forecast string").csv(out)
    return back.select("series", F.to_date("date").alias("date"), F.col("forecast").cast("double").alias("forecast"))
