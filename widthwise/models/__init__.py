"""Scoring models for record linkage, disenrollment prediction and file anomaly detection."""
