"""Jobs over a folder of tables: each function takes (spark, tables_dir).

Each job reads the tables it needs by name from ``tables_dir``, runs the
operators and returns the result as a DataFrame. Jobs whose work includes a
write (a cell store, a text folder, a checkpoint, a stream's output) write into
a fresh folder under the session's checkpoint root and return what they wrote,
read back. Where SQL can state a job's answer, a DuckDB query for it sits
beside the job as a module constant ending in ``_SQL``.
"""
