"""Jobs that read inputs, build tables with the operators and write them:
the master-data load, the feed ingest with its archive, and the warehouse."""
