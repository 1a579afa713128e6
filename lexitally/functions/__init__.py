"""Column expressions for text normalization, tokenization and line formats. All run in the JVM."""
