"""Multi-step pipelines: ingest the source, then load, publish, query and export the warehouse."""
