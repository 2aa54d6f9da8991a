"""DataFrame operators for graphs and for item frequencies."""
