"""The jobs: extraction from the response log, landing, ingestion, promotion,
marts and audits.  Each module holds DataFrame functions and ``*_job``
functions that read the source tables from a folder."""
