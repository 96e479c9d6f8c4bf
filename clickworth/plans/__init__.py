"""End-to-end attribution pipelines composed from the operators."""
