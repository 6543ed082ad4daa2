"""Jobs: each takes (spark, source_dir) and returns its result DataFrame.

Jobs that write side outputs take an ``out_dir``; when it is omitted they use
a fresh folder under the session's ``spark.checkpoint.dir``.
"""
