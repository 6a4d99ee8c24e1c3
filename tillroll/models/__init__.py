"""Models trained on the cleaned tables. Predictive models train only on pre-cutoff data."""
