"""Generic DataFrame operators, parameterized by column and independent of the portal schema."""
