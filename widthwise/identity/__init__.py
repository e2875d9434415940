"""Entity resolution: find member ids that belong to the same person or household."""
