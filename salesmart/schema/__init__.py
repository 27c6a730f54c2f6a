"""Table schemas: the single source of truth for columns, types, lengths and key constraints."""
