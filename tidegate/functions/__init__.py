"""Column expressions for epoch-millisecond timestamps, text, ordered lists and JSON messages."""
