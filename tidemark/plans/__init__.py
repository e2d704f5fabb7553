"""Named queries over a folder of tables.

Every query takes ``(spark, tables_dir)`` where ``tables_dir`` holds one
Parquet file per table (``<tables_dir>/<name>.parquet``), and returns a
DataFrame. Parameters have the defaults of the job they stand for.

* ``text_queries`` -- folders of text files (``text_files``).
* ``socket_queries`` -- lines received from feeds (``socket_lines``).
* ``record_queries`` -- the archived record log (``topic_records``).
* ``ledger_queries`` -- stored offsets and commit history (``offset_ledger``,
  ``commit_log``), with the log's offsets.
* ``message_queries`` -- chunked messages (``message_chunks``).
* ``state_queries`` -- keyed state of the ``account-state`` topic.
* ``upkeep_queries`` -- jobs that rewrite the archived log.
* ``stream_queries`` -- the streaming jobs, replayed over the tables.

Reference SQL for queries that SQL can state exactly is in ``sql/``, one
file per query, named for the query.
"""
