"""DataFrame transformations for daily weather statistics, rankings and models."""
