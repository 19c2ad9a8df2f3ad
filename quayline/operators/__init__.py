"""Domain-independent DataFrame operators for joins, ranking, merges, calendars and graphs."""
