"""Read-only checks and reports to run before, during and after a migration."""
