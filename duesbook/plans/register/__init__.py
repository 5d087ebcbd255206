"""Clean the member register and report its data quality issues."""
