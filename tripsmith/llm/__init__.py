"""Training-data operators: deduplication, filters, tokenizing and packing of documents."""
