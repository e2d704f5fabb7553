"""Operators that prepare text for training language models.

Each module holds one operator with a general interface, and beside it the
ready-to-run query over a folder of tables. ``corpus_pipeline.py`` at the top
of the repository chains five of them over the ``documents`` table.

* ``html_text`` -- main text of web pages
* ``exact_copies``, ``simhash``, ``repeated_lines``, ``repeated_passages`` --
  copies, near copies, boilerplate lines and shared passages
* ``decontamination`` -- benchmark passages inside documents
* ``secret_spans`` -- credentials in text
* ``quality`` -- a quality classifier over document statistics
* ``tool_calls`` -- linking of tool calls and results in chats
* ``packing`` -- token sequences of a fixed length
"""
