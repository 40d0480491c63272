"""Column expressions for timestamps, JSON, Avro, CSV fields and log lines."""
