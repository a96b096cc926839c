"""Domain operators: DataFrame-to-DataFrame steps of the reports."""
