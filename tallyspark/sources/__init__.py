"""Reading tables and text folders, and writing text results."""
