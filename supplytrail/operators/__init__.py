"""DataFrame-to-DataFrame operators: versions, loads, gap rules, reports, checks, estimates."""
