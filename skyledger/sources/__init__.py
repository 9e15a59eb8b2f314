"""Sources and sinks: the weather tables, catalogs, requests, responses and datasets."""
