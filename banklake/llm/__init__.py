"""Text preprocessing operators for language model training.

The rest of the library does not depend on this package. Unless documented otherwise, an operator reads
only the columns named in its arguments, so other columns never collide with its own. It treats null
text as an empty string, never truncates text, and returns empty output for empty input.
"""
