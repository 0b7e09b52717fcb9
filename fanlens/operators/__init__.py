"""DataFrame-to-DataFrame operators.

``detect`` holds the swing rules, ``ingest`` the decoding of snapshots, edge
lines and topic messages, ``metrics`` the chart aggregations and reports,
``timeseries`` the series transforms, ``usage`` the BI usage analytics and
``merge`` the import of dataset column definitions.
"""
