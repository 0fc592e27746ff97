"""Table operators: cleaning, aggregates, ordering, unions, encoders, text, SVD,
similarity, HTML extraction and search."""
