"""Fitting, validating and tuning MLlib tree ensembles on prepared features."""
