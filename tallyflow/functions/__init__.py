"""Column expressions: text decoding and splitting, byte codecs, time grids, strict number parsing."""
