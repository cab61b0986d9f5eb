"""DataFrame-to-DataFrame operators: profiling, discovery, clustering, curation and repair."""
