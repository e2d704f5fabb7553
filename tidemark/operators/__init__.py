"""DataFrame transforms. Each takes and returns a DataFrame, so the same code
serves a whole table and one micro-batch inside ``foreachBatch``."""
