"""Arrival-ordered maintenance of the current ledger rows."""
