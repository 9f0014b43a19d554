"""Jobs composed from the operators: folder queries, request answering, writes."""
