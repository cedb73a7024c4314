"""Generic DataFrame operators, independent of the funding model."""
