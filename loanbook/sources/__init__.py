"""Reading tables and inputs, and writing run outputs."""
