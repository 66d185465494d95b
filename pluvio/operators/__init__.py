"""Generic DataFrame operators, parameterised by columns, keys and thresholds."""
