"""tidemark: text and record-log analytics on Spark DataFrames.

The package is organised by layer:

* ``tidemark.functions`` -- ``Column -> Column`` building blocks (decoding,
  tokenizing, offset parsing, batch numbering, report formatting).
* ``tidemark.operators`` -- ``DataFrame -> DataFrame`` transforms that serve a
  whole table and a single micro-batch alike.
* ``tidemark.sources`` -- readers and writers: text files, record logs, the
  offset ledger, console previews and text sinks.
* ``tidemark.streaming`` -- Structured Streaming runners and the long-running
  jobs (socket word count, topic tail, offset ledger, message reassembly).
* ``tidemark.plans`` -- named, ready-to-run queries over a folder of tables,
  also runnable from the shell: ``python -m tidemark QUERY TABLES_DIR``.
"""

__version__ = "0.1.0"
