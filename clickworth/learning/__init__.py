"""Estimators and models that refine the manually configured rules using a site's own data."""
