"""Fee schedules, fee assessments and member balances."""
