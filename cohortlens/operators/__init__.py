"""DataFrame-to-DataFrame building blocks of the monitoring jobs."""
