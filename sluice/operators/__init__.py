"""DataFrame -> DataFrame building blocks that the jobs compose."""
