"""DataFrame operators: ordering, hierarchy, codes, linkage, audits and the file manifest."""
