"""End-to-end plans: runnable queries over a table folder and batch jobs."""
