"""DataFrame-to-DataFrame operators for batch data and individual micro-batches."""
