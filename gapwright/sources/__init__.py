"""Dataset schemas, and the formats used to read, ingest and store the datasets."""
