"""Parse raw text into clean, priced invoice lines and audit the lines that are dropped."""
