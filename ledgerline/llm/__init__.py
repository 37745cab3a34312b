"""Jobs that prepare text for training language models: quality rules,
near-duplicate and substring dedup, secret scans, mixing, packing, web pages
and archives."""
