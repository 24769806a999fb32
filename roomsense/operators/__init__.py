"""DataFrame operators: decoding, windows, rule matching and alert topics."""
