"""Column functions built entirely from native Spark expressions so that they benefit from code generation."""
