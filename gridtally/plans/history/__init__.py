"""Change history of the coverage table across consecutive releases."""
