"""Data quality reports on rule violations, file deliveries and issues that single-field rules cannot detect."""
