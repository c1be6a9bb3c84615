"""Column expressions for text, timestamps, JSON values and HTML markup."""
