"""Reports and jobs: whole queries over flight records."""
