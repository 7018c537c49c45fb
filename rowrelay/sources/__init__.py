"""Record and schema sources: Parquet directories, Kafka and a schema registry."""
