"""Reading and writing of tables, delivered CSV files and text reports."""
