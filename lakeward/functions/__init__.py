"""Column expressions and helpers: names and months, JSON shape, time conversions, and
range-chunked ordered calculations."""
