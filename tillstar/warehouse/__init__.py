"""The persisted star schema: table definitions and the writers for dimensions and facts."""
