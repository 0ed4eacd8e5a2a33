"""Column builders for the cleansing, date and money rules."""
