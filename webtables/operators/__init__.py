"""DataFrame-in, DataFrame-out operators: extraction, cleaning, analyses, profiles, lookups and assets."""
