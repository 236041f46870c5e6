"""Tagged time-series queries on Spark.

Raw, byte-encoded exports of a time-series store (a name dictionary and a data
table of binary cells) become ordinary DataFrames: names resolve to UIDs, series
are selected by metric, tags and time with row-key ranges pushed into the scan,
cells are decoded with built-in column expressions, and whole tables of requests
are answered in one pass.

Subpackages: ``functions`` (column expressions), ``sources`` (readers, live
cells, result folders), ``operators`` (dictionary lookups, filters, decoders,
joins, catalog), ``plans`` (series requests, request tables, points tables),
``streaming`` (jobs kept current from a cell stream).  ``jobs`` holds ready-made
jobs over a folder of exports.
"""
