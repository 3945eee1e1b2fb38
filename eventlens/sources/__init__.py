"""Sources: tables, text files, streams, message topics and delimited-log ingest."""
