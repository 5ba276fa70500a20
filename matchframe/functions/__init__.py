"""Column expressions: name cleaning, edit distance and the four similarity scorers."""
