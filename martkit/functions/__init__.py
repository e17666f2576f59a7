"""Column functions: missing-value rules, text, date and number conversions."""
