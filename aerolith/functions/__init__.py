"""Column-level functions: JSON decoding, event time, ratios, hashed
uniforms, tokens and letter classes, and HTML block extraction."""
