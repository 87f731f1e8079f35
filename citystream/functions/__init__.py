"""Column expressions: time buckets, geography, AQI bands, texts and JSON encoders."""
