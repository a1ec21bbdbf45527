"""Training-data operators: deduplication, filtering, scoring, search, mixing and tokenisation of documents."""
