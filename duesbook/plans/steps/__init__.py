"""Individual reconciliation steps, for inspecting the output of each operator."""
