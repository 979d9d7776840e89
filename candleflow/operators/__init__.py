"""DataFrame transformations from raw pages to validated candles, shared by batch and streaming."""
