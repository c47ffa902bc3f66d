"""Alternative anomaly detection methods for turbine-days, and tools for anomaly triage."""
