"""Column expressions: text, dates, keys, money, tariffs and alert statuses."""
