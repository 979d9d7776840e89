"""Default feed settings. Each can be overridden through a function argument."""

# Candle window length, watermark delay and micro-batch trigger interval, in seconds.
WINDOW_SECONDS = 5
DELAY_SECONDS = 10
TRIGGER_SECONDS = 5

# The exchange's page size, and the per-symbol trade limit for one poll cycle (five pages).
TRADES_PER_PAGE = 1_000
TRADES_PER_CYCLE = 5 * TRADES_PER_PAGE

# Number of trade log partitions, and number of candles retained in the live tail.
LOG_PARTITIONS = 3
TAIL_CANDLES = 10_000

# The asset in which turnover and cross rates are denominated.
HOME_ASSET = "ZUVK"
