"""Column expressions: tokenizing, strict parsing, labels and tick arithmetic."""
