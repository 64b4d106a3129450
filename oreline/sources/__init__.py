"""Reading the stored tables and feeds, and writing job outputs."""
