"""Statistical models fitted on trades and candles."""
