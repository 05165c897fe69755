"""Training-data operators: deduplication, cleaning, scoring, packing and archives of text."""
