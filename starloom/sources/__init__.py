"""Raw data sources: the operational database, review files and the exchange rate API."""
