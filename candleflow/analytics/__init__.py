"""Market and feed analytics over the trade archive and the candle history."""
