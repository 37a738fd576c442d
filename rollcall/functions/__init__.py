"""Column expressions: text, UTC time, strict JSON and framed Avro."""
