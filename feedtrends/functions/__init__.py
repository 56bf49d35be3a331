"""Column expressions: JSON message decoding, text and time functions."""
