"""Jobs that read inputs, run operators and write the results. All jobs are idempotent."""
