"""Reports and analyses composed from the operators."""
