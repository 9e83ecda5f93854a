"""DataFrame operators: cleaning, graph building, ranking, placement, crawl logic."""
