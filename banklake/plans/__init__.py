"""Table lineage: query plans for ad-hoc queries and the layout of the stored tables."""
