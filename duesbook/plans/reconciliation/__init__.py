"""The main job: derive each payer's expected membership type and fee from their age, and report discrepancies."""
