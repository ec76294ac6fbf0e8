"""pricevault: daily market prices (exchange rates, precious metals, Brent crude) on Spark.

Provider responses and landed lake documents are parsed into an insert-only Data Vault,
published as a gap-filled star schema and analysed (averages, correlations, aligned series,
linear and random-forest forecasts). Every step is a DataFrame transform; only the jobs in
``pricevault.plans`` and the sinks touch storage.
"""

__all__ = ["functions", "sources", "operators", "sinks", "plans", "streaming"]
