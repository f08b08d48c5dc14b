"""The batch jobs that change tables. Each takes a session and an input folder."""
