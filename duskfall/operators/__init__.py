"""Generic DataFrame operators, parameterized by column names."""
