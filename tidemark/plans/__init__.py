"""Jobs and reports over raw loads: each public function takes (spark, root) and returns a DataFrame.

``root`` is a folder holding the exported tables (``raw_<dataset>.parquet``,
``landed_files.parquet``). Every function reads whole tables; results grow
with them. Functions that write take their output folder from the session's
checkpoint folder or from an explicit argument.
"""
