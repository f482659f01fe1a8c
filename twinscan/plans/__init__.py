"""Jobs: each takes (spark, data_dir) and returns the DataFrame it computes.

``data_dir`` holds the input tables as ``<name>.parquet``. The jobs chain the
operators of ``twinscan.operators`` and ``twinscan.sources``.
"""
