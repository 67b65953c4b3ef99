"""DataFrame operators: owner enrichment, totals, ordering and directory maintenance."""
