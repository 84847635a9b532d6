"""DataFrame-to-DataFrame steps of the underwriting-result jobs."""
