"""Jobs that ingest delivered text files into tables and persist the atlas between stages."""
