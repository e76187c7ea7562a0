"""File I/O for stored tables, uploaded CSV files and reports."""
