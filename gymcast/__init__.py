"""Spark jobs for athlete score forecasting and budgeted fantasy lineups.

Subpackages: ``sources`` (table readers, page extraction, the score store), ``functions``
(column expressions), ``operators`` (DataFrame transforms), ``plans`` (jobs over a table
folder) and ``streaming`` (incremental ingestion of score collections).
"""
