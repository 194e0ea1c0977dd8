"""Jobs composed from the operators, and the named queries over a folder of tables."""
