"""End-to-end jobs. Each takes a session and the folder holding the input
tables, and returns its result as a DataFrame; jobs that write return what
they read back from the written table."""
