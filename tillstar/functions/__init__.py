"""Column expressions for strict text parsing, date arithmetic and exact monetary arithmetic."""
