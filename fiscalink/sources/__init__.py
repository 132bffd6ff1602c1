"""Readers for the delivered tables, raw ledger files and correction workbooks; sinks."""
