"""Column functions: codecs, clocks, calendar and market attributes, feed shaping."""
