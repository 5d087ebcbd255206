"""Entity resolution for merged members, duplicate members and unmatched payments."""
