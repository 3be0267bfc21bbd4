"""Column expressions: code decoding, indicators, calendar arithmetic, binning, text."""
