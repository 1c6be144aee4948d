"""DataFrame-to-DataFrame operators: reports, documents, graph, algorithms, checks, statistics, synthesis."""
