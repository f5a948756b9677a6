"""DataFrame-to-DataFrame transforms: conform, clean, features, aggregates,
profiles, data-quality checks, merge, sampling and the tip model."""
