"""DataFrame operators: baskets, listings, samples, models, profiles, rankings and sketches."""
