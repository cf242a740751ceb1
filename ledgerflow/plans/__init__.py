"""Jobs composed from the operators, and reports over a folder of landed tables."""
