"""Column expressions: time keys, codecs and report text. All built-in Spark functions."""
