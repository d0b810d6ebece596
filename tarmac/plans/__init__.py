"""Composed jobs over flight tables, and the SQL statements the tests check them against."""
