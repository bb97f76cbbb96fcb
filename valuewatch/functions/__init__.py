"""Column expressions for parsing, UTC calendar arithmetic, histogram binning and business rules."""
