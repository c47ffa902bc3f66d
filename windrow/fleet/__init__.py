"""Fleet reports: energy, availability, power curves and wind."""
