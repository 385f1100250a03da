"""The silver tables and the gold marts built from them."""
