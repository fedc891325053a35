"""The order datasets and reports composed from the operators."""
