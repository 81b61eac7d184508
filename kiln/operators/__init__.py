"""Generic DataFrame operators.  Each takes and returns DataFrames and knows
nothing about particular tables."""
