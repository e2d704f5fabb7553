"""Readers and writers: tables, text files, record logs, ledger, sinks."""
