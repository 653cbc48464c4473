"""DataFrame operators: staging, temporal joins and history, marts, figures, quality."""
