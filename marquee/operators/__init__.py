"""DataFrame -> DataFrame building blocks of the film jobs."""
