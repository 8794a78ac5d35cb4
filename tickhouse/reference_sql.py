"""Reference SQL of the jobs whose results plain SQL can state, by job name.

Each statement runs in DuckDB over views named after the tables.
"""

from tickhouse.operators import feed, market_history, reports

QUERIES: dict[str, str] = {
    "star_view": reports.STAR_VIEW_SQL,
    "session_high_low": reports.SESSION_HIGH_LOW_SQL,
    "intraday_trend": reports.INTRADAY_TREND_SQL,
    "returns_distribution": reports.RETURNS_DISTRIBUTION_SQL,
    "volume_by_session": reports.VOLUME_BY_SESSION_SQL,
    "sentiment_index": reports.SENTIMENT_INDEX_SQL,
    "market_sentiment": reports.MARKET_SENTIMENT_SQL,
    "live_ticker": reports.LIVE_TICKER_SQL,
    "orphan_facts": reports.ORPHAN_FACTS_SQL,
    "daily_volatility": market_history.DAILY_VOLATILITY_SQL,
    "market_dominance": market_history.MARKET_DOMINANCE_SQL,
    "change_24h_check": market_history.CHANGE_24H_CHECK_SQL,
    "top_movers": market_history.TOP_MOVERS_SQL,
    "market_index": market_history.MARKET_INDEX_SQL,
    "coin_beta": market_history.COIN_BETA_SQL,
    "latest_prices": feed.LATEST_PRICES_SQL,
    "feed_projection": feed.FEED_PROJECTION_SQL,
    "coin_ticker": feed.COIN_TICKER_SQL,
}
