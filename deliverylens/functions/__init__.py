"""Column expressions shared by every report: exact money, VAT and tariffs."""
