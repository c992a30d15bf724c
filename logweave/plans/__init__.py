"""End-to-end plans: reports, jobs, checks and incremental stores."""
