"""End-to-end jobs per ledger layout and for all years."""
