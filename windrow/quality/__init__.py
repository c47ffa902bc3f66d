"""Data quality: delivery audits, sensor fault detection, gap analysis and alternative imputation."""
