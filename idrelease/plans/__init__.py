"""Release pipelines composed from the operators."""
