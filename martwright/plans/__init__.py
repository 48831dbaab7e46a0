"""Query plans: shop queries, trip marts, trip lookups and pipelines."""
