"""Jobs and analytical plans built from the operators."""
