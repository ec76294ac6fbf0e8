"""Analyses over ``prices``: instrument selection, daily means, blends, pivots, correlation.

``prices`` has one row per fact row: ``(date, entity_type, entity_code, source, price)``.
Means skip NULL prices and an all-NULL group gives NULL. Every mean is the exact decimal
sum cast to double and divided by the count, so it does not depend on row order.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricevault.functions import METAL_NAMES, lookup_label


def mean_price(col: str = "price") -> Column:
    """Order-independent mean: exact decimal sum as double over the non-null count."""
    return F.try_divide(F.sum(col).cast("double"), F.count(col).cast("double"))


def filter_instrument(prices: DataFrame, entity_type: str, entity_code: str | None = None) -> DataFrame:
    """An instrument's ``(date, entity_code, price)``; a NULL code matches any of the type."""
    rows = prices.filter(F.col("entity_type") == entity_type)
    if entity_code is not None:
        rows = rows.filter(F.col("entity_code") == entity_code)
    return rows.select("date", "entity_code", "price")


def filter_date_window(prices: DataFrame, as_of: Column | dt.date, a: int = 14, b: int | None = 1) -> DataFrame:
    """Rows with ``as_of - a <= date <= as_of - b``; ``b=None`` has no upper bound."""
    as_of = F.lit(as_of) if isinstance(as_of, dt.date) else as_of
    cond = F.col("date") >= F.date_sub(as_of, a)
    if b is not None:
        cond = cond & (F.col("date") <= F.date_sub(as_of, b))
    return prices.filter(cond)


def daily_price(rows: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Mean price per date (and ``keys``), collapsing duplicate rows."""
    return rows.groupBy(*keys, "date").agg(mean_price().alias("avg_price"))


def brent_blend(prices: DataFrame) -> DataFrame:
    """Unweighted daily mean across Brent sources; a source's leading zeros count."""
    return (prices.filter(F.col("entity_type") == "brent")
            .groupBy("date").agg(mean_price().alias("blend")))


def currency_cells(prices: DataFrame) -> DataFrame:
    """Daily mean per currency: ``(date, entity_code, cell)``, NULL when no price that day."""
    return (prices.filter(F.col("entity_type") == "currency")
            .groupBy("date", "entity_code").agg(mean_price().alias("cell")))


def complete_dates(prices: DataFrame) -> DataFrame:
    """Dates on which every currency that has any price has one.

    A currency with no price at all is not counted; one missing currency removes the date
    for all. Counted as distinct priced codes per date against the total number of codes.
    """
    priced = (prices.filter((F.col("entity_type") == "currency") & F.col("price").isNotNull())
              .select("date", "entity_code").distinct())
    per_date = priced.groupBy("date").agg(F.count("*").alias("n"))
    total = priced.agg(F.countDistinct("entity_code").alias("total"))
    return per_date.join(F.broadcast(total), F.col("n") == F.col("total")).select("date")


def pivot_long(prices: DataFrame) -> DataFrame:
    """Wide currency table in long form: every (date, code) of the currency rows.

    The distinct currency codes (the dimension of the table, tens of codes) are read to the
    driver and attached to each distinct date as a literal array, so the grid needs no
    join; cells come from a left join with the daily means on ``(date, entity_code)``.
    """
    cur = prices.filter(F.col("entity_type") == "currency")
    codes = sorted((r[0] for r in cur.select("entity_code").distinct().collect() if r[0] is not None),
                   key=lambda c: c.encode("utf-8"))
    spark = prices.sparkSession
    if not codes:
        return spark.createDataFrame([], "date date, entity_code string, cell double")
    grid = cur.select("date").distinct().select(
        "date", F.explode(F.array(*[F.lit(c) for c in codes])).alias("entity_code"))
    return grid.join(currency_cells(prices), ["date", "entity_code"], "left")


def metal_labels(prices: DataFrame, labels: Mapping[str, str] | None = None) -> DataFrame:
    """Metal price rows with the caller's display label; unknown codes get NULL."""
    return (prices.filter(F.col("entity_type") == "metal")
            .select("date", "entity_code", "price", lookup_label(F.col("entity_code"), labels).alias("label")))


def metal_mean(labelled: DataFrame, by_date: bool = False) -> DataFrame:
    """Mean price per label (and date); rows without a label are dropped."""
    keys = ("date", "label") if by_date else ("label",)
    return labelled.filter(F.col("label").isNotNull()).groupBy(*keys).agg(mean_price().alias("mean_price"))


def instrument_list(dim_currency: DataFrame, dim_brent: DataFrame) -> DataFrame:
    """Selectable instruments with their 1-based rank in byte order within each kind."""
    metals = dim_currency.sparkSession.createDataFrame(
        [("metal", name) for name in METAL_NAMES.values()], "kind string, code string")
    rows = (dim_currency.select(F.lit("currency").alias("kind"), F.col("char_code").alias("code"))
            .unionByName(dim_brent.select(F.lit("brent").alias("kind"), F.col("source").alias("code")))
            .unionByName(metals).distinct())
    return rows.withColumn("ord", F.row_number().over(Window.partitionBy("kind").orderBy("code")).cast("int"))


def price_table(daily: DataFrame) -> DataFrame:
    """One instrument's daily prices in date order as ``(position, Date, Price)``.

    A daily series has one row per date, so the single ordered window stays small.
    """
    return (daily.select(F.row_number().over(Window.orderBy("date")).cast("int").alias("position"),
                         F.col("date").alias("Date"), F.col("avg_price").alias("Price"))
            .orderBy("position"))


def time_index(daily: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Zero-based position ``t`` of each dated observation within its series."""
    w = Window.partitionBy(*keys).orderBy("date")
    return daily.withColumn("t", (F.row_number().over(w) - 1).cast("int"))


def instrument_days(prices: DataFrame) -> DataFrame:
    """Each instrument's daily mean price."""
    return prices.groupBy("entity_type", "entity_code", "date").agg(mean_price().alias("price"))


def price_returns(prices: DataFrame) -> DataFrame:
    """Log return of each instrument's daily mean price against its previous priced date.

    Days without a positive price are left out first, so filler zeros give no return.
    """
    days = Window.partitionBy("entity_type", "entity_code").orderBy("date")
    return (instrument_days(prices).filter("price > 0")
            .withColumn("prev_date", F.lag("date").over(days))
            .withColumn("log_return", F.log(F.col("price") / F.lag("price").over(days)))
            .filter("prev_date IS NOT NULL")
            .select("entity_type", "entity_code", "date", "prev_date", "log_return"))


def _last_days(n: int) -> Window:
    day = F.datediff("date", F.lit("1970-01-01").cast("date"))
    return Window.partitionBy("entity_type", "entity_code").orderBy(day).rangeBetween(1 - n, 0)


def price_volatility(prices: DataFrame, days: int = 30) -> DataFrame:
    """Sample standard deviation of each instrument's log returns over the last calendar days.

    ``n_returns`` is how many returns the window holds; one alone has no deviation.
    """
    window = _last_days(days)
    return price_returns(prices).select(
        "entity_type", "entity_code", "date", F.count("log_return").over(window).alias("n_returns"),
        F.stddev_samp("log_return").over(window).alias("volatility"))


def rolling_means(prices: DataFrame, spans: tuple[int, ...] = (7, 30)) -> DataFrame:
    """Each instrument's daily mean price and its means over the last calendar days, as ``mean_<days>``."""
    return instrument_days(prices).select("entity_type", "entity_code", "date", "price", *[
        F.avg("price").over(_last_days(n)).alias(f"mean_{n}") for n in spans])


def price_cube(prices: DataFrame) -> DataFrame:
    """Number and mean of prices and log returns by instrument, group, month and year, with all subtotals.

    A NULL ``entity_code`` stands for a whole group and, with a NULL ``entity_type``, for everything; a NULL
    ``month`` stands for a year and, with a NULL ``year``, for the whole time. Prices of different
    units have no mean. Days are added up by instrument and month first, so that the subtotals are made from few rows.
    """
    returns = price_returns(prices).select("entity_type", "entity_code", "date", F.lit(None).cast("double").alias("price"), "log_return")
    days = instrument_days(prices).filter("price > 0").withColumn("log_return", F.lit(None).cast("double")).unionByName(returns)
    measures = {"n_prices": F.count("price"), "total": F.sum("price"), "n_returns": F.count("log_return"), "moved": F.sum("log_return")}
    months = (days.groupBy("entity_type", "entity_code", F.year("date").alias("year"), F.month("date").alias("month"))
              .agg(*[measure.alias(name) for name, measure in measures.items()]))
    keys = [F.col(c) for c in ("entity_type", "entity_code", "year", "month")]
    sets = [keys[:scope] + keys[2:2 + period] for scope in range(3) for period in range(3)]
    return (months.groupingSets(sets, *keys).agg(*[F.sum(name).alias(name) for name in measures], F.grouping("entity_code").alias("wide"))
            .select(*keys, "n_prices", F.when(F.col("wide") == 0, F.col("total") / F.col("n_prices")).alias("mean_price"),
                    "n_returns", F.try_divide("moved", "n_returns").alias("mean_return")))


def cross_rates(fact: DataFrame, base: str | None = None, quote: str | None = "USD") -> DataFrame:
    """``(date, base_code, quote_code, cross_rate)`` on dates both currencies have a unit rate.

    ``fact`` has its date as ``date_value``. A unit rate is value over nominal, both positive;
    a NULL ``base`` or ``quote`` stands for every code. Pairs are joined by date, so their
    number is bounded by the currencies of a day.
    """
    unit = (fact.filter((F.col("entity_type") == "currency") & (F.col("value") > 0) & (F.col("nominal") > 0))
            .select(F.col("date_value").alias("date"), F.col("entity_code").alias("code"),
                    (F.col("value").cast("double") / F.col("nominal").cast("double")).alias("rate")))
    of = lambda code, side: (unit if code is None else unit.filter(F.col("code") == code)).select(
        "date", F.col("code").alias(f"{side}_code"), F.col("rate").alias(f"{side}_rate"))
    return of(base, "base").join(of(quote, "quote"), "date").select(
        "date", "base_code", "quote_code", (F.col("base_rate") / F.col("quote_rate")).alias("cross_rate"))


def corr_matrix(prices: DataFrame) -> DataFrame:
    """Pearson correlation of daily mean price levels for every ordered pair of currencies.

    Over the complete dates only, diagonal included; NULL when there are fewer than two dates
    or either series is constant there. Without complete dates every pair is NULL. Fewer than two currencies give no rows.

    The k x k matrix comes from MLlib's distributed ``Correlation`` over one centred vector
    per date, so no row is emitted per pair and date. The code list (k, a few hundred at
    most) is read to the driver to fix the vector positions.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.stat import Correlation

    spark = prices.sparkSession
    schema = "code_a string, code_b string, corr double"
    dates = complete_dates(prices)
    cells = (currency_cells(prices).filter(F.col("cell").isNotNull())
             .join(dates, "date", "left_semi"))
    stats = cells.groupBy("entity_code").agg(
        F.avg("cell").alias("mu"), (F.min("cell") < F.max("cell")).alias("varies"),
        F.count("*").alias("n"))
    priced = currency_cells(prices).filter(F.col("cell").isNotNull()).select("entity_code").distinct()
    info = {r.entity_code: bool(r.varies and r.n >= 2)
            for r in priced.join(stats, "entity_code", "left").select("entity_code", "varies", "n").collect()}
    codes = sorted(info, key=lambda c: c.encode("utf-8"))
    if len(codes) < 2:
        return spark.createDataFrame([], schema)
    centred = cells.join(F.broadcast(stats.select("entity_code", "mu")), "entity_code").select(
        "date", "entity_code", (F.col("cell") - F.col("mu")).alias("x"))
    wide = centred.groupBy("date").pivot("entity_code", codes).agg(F.first("x"))
    cols = [f"c{i}" for i in range(len(codes))]
    wide = wide.select(*[F.col(f"`{c}`").alias(n) for c, n in zip(codes, cols)])
    vectors = VectorAssembler(inputCols=cols, outputCol="features").transform(wide).select("features")
    matrix = Correlation.corr(vectors, "features").head()[0].toArray() if any(info.values()) else None
    out = []
    for i, a in enumerate(codes):
        for j, b in enumerate(codes):
            value = None
            if matrix is not None and info[a] and info[b]:
                v = float(matrix[i][j])
                value = None if v != v else max(-1.0, min(1.0, v))
            out.append((a, b, value))
    return spark.createDataFrame(out, schema)
