"""DataFrame transformations. Writing output tables is left to the jobs in ``plans``."""
