"""Column expressions shared by the operators: dates, labels, demographic bands and other helpers."""
