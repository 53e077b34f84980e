"""Finance reports that break down compensation by time, owner, usage, street and closure."""
