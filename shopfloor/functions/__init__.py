"""Column-level building blocks: money, calendar, labels and seeded draws."""
