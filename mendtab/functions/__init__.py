"""Column expressions shared by every job: missing values, numbers in text, dates and text keys."""
