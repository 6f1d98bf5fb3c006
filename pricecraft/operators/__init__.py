"""DataFrame operators: cleaning, marts, series features, pricing and reports."""
