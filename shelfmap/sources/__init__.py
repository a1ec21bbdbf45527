"""Reading the input tables and writing the stored result tables."""
