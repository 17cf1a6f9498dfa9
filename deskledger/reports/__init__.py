"""Reports on interactions: volumes, call durations, satisfaction and staffing."""
