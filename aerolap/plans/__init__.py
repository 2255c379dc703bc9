"""Named jobs.  Each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is the folder holding the flight tables as Parquet
(``flight_records``, ``flight_lines``, ``airline_codes``, ``airport_zones``).
Jobs that write tables also take an output root, defaulting to a folder in the
session's warehouse.
"""
