"""DataFrame operators: decoders, windows, watermark replay, joins, state, sessions."""
