"""fiscalink: clean yearly regional fiscal ledgers and link county rows to administrative codes.

The library is a set of DataFrame -> DataFrame transformations:

* ``functions``  - column functions for Han place names and messy cells;
* ``operators``  - order-preserving windows, hierarchy recovery, code pools,
                   the record-linkage cascade and audits;
* ``sources``    - readers for the delivered tables, raw CSV files and correction workbooks,
                   and year-partitioned sinks;
* ``plans``      - the end-to-end jobs for each ledger layout and for all years at once;
* ``streaming``  - the arrival-ordered upsert of ledger files.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
