"""The four daily feeds and the names the vault uses for them."""

from __future__ import annotations

CURRENCIES = "currencies"
METALS = "metals"
BRENT_EIA = "brent_eia"
BRENT_MOEX = "brent_moex"

# Historical lake folders, in the order their keys sort.
FEEDS = (CURRENCIES, METALS, BRENT_EIA, BRENT_MOEX)
BRENT_FEEDS = (BRENT_EIA, BRENT_MOEX)

# record_source written by each feed's loader.
RECORD_SOURCE = {
    CURRENCIES: "cbr_currency_api",
    METALS: "cbr_metals_api",
    BRENT_EIA: "eia_api",
    BRENT_MOEX: "moex_api",
}

# Brent source tag of each Brent feed.
BRENT_SOURCE = {BRENT_EIA: "eia", BRENT_MOEX: "moex"}
BRENT_SOURCES = ("eia", "moex")

HISTORICAL_PREFIXES = tuple(f"historical/{feed}/" for feed in FEEDS)
