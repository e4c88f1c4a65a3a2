"""DataFrame-to-DataFrame building blocks of the catalog jobs."""
