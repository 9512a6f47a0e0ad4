"""Query plans: reports, analyses, batch jobs and incremental maintenance."""
