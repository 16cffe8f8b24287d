"""Column functions: JSON profile fields, email helpers and array functions."""
